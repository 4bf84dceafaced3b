import math

import numpy as np
import pytest

from tests.llm.corpora import generate_vectors_at_cosine, units
from tillstar.llm.binary_codes import Codes
from tillstar.llm.cells import Cells


def query_codes(vectors: np.ndarray) -> np.ndarray:
    return Codes.of(vectors, 0).query


@pytest.mark.parametrize("dimension", [3, 64, 384])
@pytest.mark.parametrize("count", [1, 200, 200_000])
def test_collision_rate_at_threshold_meets_target_recall(dimension, count):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(3000, dimension)))
    left = query_codes(base_vectors)
    right = query_codes(generate_vectors_at_cosine(rng, base_vectors, 0.9))
    cells = Cells.sized(count, 0.9, 0.999, seed=0)
    collisions = [
        cells.of(left, table) == cells.of(right, table) for table in range(cells.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.997


def test_fine_cells_need_under_half_the_tables_of_hyperplane_lsh():
    collision_prob = (1 - math.acos(0.9) / math.pi) ** 18
    assert (
        Cells.sized(2**18, 0.9, 0.999, seed=0).tables
        < math.log(0.001, 1 - collision_prob) / 2
    )


def test_random_vectors_are_balanced_across_cells():
    codes = query_codes(units(np.random.default_rng(1).normal(size=(50_000, 64))))
    _, sizes = np.unique(
        Cells.sized(256, 0.9, 0.999, seed=0).of(codes, 0), return_counts=True
    )
    assert np.average(sizes, weights=sizes) < 2 * len(codes) / 256


def test_cell_assignment_depends_on_vector_and_dimension_but_not_batch():
    codes = query_codes(units(np.random.default_rng(2).normal(size=(100, 64))))
    cells = Cells.sized(2**20, 0.9, 0.999, seed=0)
    assert cells.of(codes, 3).tolist() == [cells.of(code[None], 3)[0] for code in codes]
    coarse_cells = Cells.sized(2, 0.9, 0.999, seed=0)
    assert not set(coarse_cells.of(codes, 0)) & set(coarse_cells.of(codes[:, :63], 0))


def test_cosine_threshold_of_one_needs_one_table():
    assert Cells.sized(2**20, 1.0, 0.999, seed=0).tables == 1
