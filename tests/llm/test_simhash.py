import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    documents,
    generate_rows_with_duplicates,
    brute_force_component_ids,
)
from tests.support import collect_rows, count_shuffles_with_column
from tillstar.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    simhash_groups,
)
from tillstar.llm.vantage import HALF_MASKS, VantageTree, hamming_distance


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def brute_force(
    ids: list[int], fingerprints: np.ndarray, max_distance: int = 3
) -> Counter:
    components = brute_force_component_ids(
        ids, hamming_distance(fingerprints[:, None], fingerprints) <= max_distance
    )
    return Counter(zip(ids, fingerprints.view(np.int64).tolist(), components))


def test_simhash_groups_match_brute_force(spark):
    rows = [*generate_rows_with_duplicates(), (3, "É é"), (4, "é é"), (4, "é é")]
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    expected = brute_force([doc_id for doc_id, _ in rows], fingerprints)
    assert collect_rows(simhash_groups(documents(spark, rows))) == expected


@pytest.mark.parametrize("shard_size, reach", [(100, 3), (300, 4), (10_000, 5)])
def test_chains_and_dense_clusters_match_brute_force_across_shard_sizes(
    spark, as_if_large, shard_size, reach
):
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(1000)]
    values += [
        flip_random_bits(value, rng.choice([reach, reach + 1])) for value in values
    ]
    values += [flip_random_bits(values[0], rng.randrange(4)) for _ in range(1000)]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], reach))
    ids = rng.sample(range(10**6), len(values))
    fingerprints = np.array(values, np.uint64)
    df = spark.createDataFrame(
        zip(ids, fingerprints.view(np.int64).tolist()), ["doc_id", "fingerprint"]
    )
    assert collect_rows(group_fingerprints(df, reach, shard_size)) == brute_force(
        ids, fingerprints, reach
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    trees = [VantageTree.grow(points, 10, mask) for mask in HALF_MASKS]
    leaf_visits = sum(len(tree.within_reach(points[:500], 3)[0]) for tree in trees)
    assert leaf_visits < 0.03 * 500 * 2**10


@pytest.mark.parametrize("reach", range(7))
@pytest.mark.parametrize("varying", [2**64 - 1, 2**32 - 1, 2**36 - 2**24])
def test_range_search_visits_each_neighbour_leaf_in_at_least_one_tree(reach, varying):
    rng = np.random.default_rng(reach)
    points = rng.integers(0, 2**64, 3000, np.uint64) & np.uint64(varying)
    bit_positions = rng.permuted(
        np.tile(np.arange(64, dtype=np.uint64), (len(points), 1)), axis=1
    )
    neighbours = points ^ (np.uint64(1) << bit_positions[:, :reach]).sum(axis=1)
    matched_indices = set()
    for tree in (VantageTree.grow(points, 6, mask) for mask in HALF_MASKS):
        indices, leaves = tree.within_reach(points, reach)
        matched_indices.update(indices[leaves == tree.home(neighbours)[indices]])
    assert len(matched_indices) == len(points)


def test_leaves_stay_balanced_when_fingerprints_share_one_half():
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    points[:10_000] &= HALF_MASKS[1]
    leaf_sizes = np.bincount(VantageTree.grow(points, 6, HALF_MASKS[0]).home(points))
    assert leaf_sizes.max() < 4 * len(points) / 2**6


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b c"),
        (9, "A  b\nC"),
        (2, "d e"),
        (2, "d e"),
        (2, "other"),
        (5, None),
        (6, " "),
    ]
    docs = documents(
        spark, [*rows, (None, "only without an id"), (None, "another without one")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and count_shuffles_with_column(deduplicated_df, "row") == 1
    )
    assert collect_rows(
        deduplicated_df.select("doc_id", "text", "fingerprint")
    ) == Counter(
        (*row, "extra")
        for row in [
            (9, "A  b\nC"),
            (2, "d e"),
            (2, "other"),
            (5, None),
            (None, "only without an id"),
            (None, "another without one"),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
