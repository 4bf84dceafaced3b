"""Cross-polytope LSH, with enough independent hash tables that similar vectors share a bucket.

A vector hashes to the random direction, or its negation, with the largest projection (cf. Andoni
et al., "Practical and Optimal LSH for Angular Distance", 2015). Similar vectors collide far more
often under one b-bit hash than under b hyperplane hashes, so fewer tables give the same recall.
Each table adds one copy of all codes to the shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np

# A bucket ID stores the hashes in this many low bits, and the vector dimension above them.
_CELL_BITS = 40
# Each hash bit doubles the number of directions, so finer buckets concatenate several hashes.
_CHOICE_BITS = 9
# Standard deviation of the directions, which are rounded so dot products with codes are exact.
_SPREAD = 1024
_TRIALS = 1 << 14


@dataclass(frozen=True)
class Cells:
    """LSH parameters: the number of ``tables`` and the ``bits`` of each hash in a bucket ID."""

    tables: int
    bits: tuple[int, ...]
    seed: int

    @classmethod
    def sized(
        cls, num_buckets: float, cosine: float, recall: float, seed: int
    ) -> "Cells":
        """Configure tables of ``num_buckets`` buckets to achieve ``recall`` at ``cosine``."""
        total_bits = min(math.ceil(math.log2(max(num_buckets, 2))), _CELL_BITS)
        num_hashes = math.ceil(total_bits / _CHOICE_BITS)
        bits = tuple((total_bits + i) // num_hashes for i in range(num_hashes))
        p_miss = 1 - math.prod(
            _collision_probability_bound(width, cosine) for width in bits
        )
        return cls(math.ceil(math.log(1 - recall, p_miss)) if p_miss else 1, bits, seed)

    def of(self, codes: np.ndarray, table: int) -> np.ndarray:
        """Hash integer vectors to bucket IDs in one table. Deterministic across tasks."""
        rng = np.random.default_rng([self.seed, 2, table])
        dimension = codes.shape[1]
        buckets = np.zeros(len(codes), np.int64)
        for width in self.bits:
            directions = np.rint(rng.normal(0, _SPREAD, (dimension, 1 << width - 1)))
            buckets = buckets << width | _cross_polytope_hash(codes @ directions)
        return buckets | dimension << _CELL_BITS


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Encode the index and sign of each row's largest-magnitude projection."""
    columns = np.abs(projections).argmax(axis=1)
    return 2 * columns + (projections[np.arange(len(columns)), columns] > 0)


def _collision_probability_bound(bits: int, cosine: float) -> float:
    """Estimate a lower bound on the collision probability of two vectors at ``cosine``.

    In any dimension, their projections are normal with that correlation. The bound is the Monte
    Carlo collision rate minus three standard errors, floored at the random collision rate.
    """
    shape = (2, _TRIALS, 1 << bits - 1)
    projections, noise = np.random.default_rng(0).standard_normal(shape, np.float32)
    correlated = cosine * projections + math.sqrt(1 - cosine**2) * noise
    rate = float(
        np.mean(_cross_polytope_hash(projections) == _cross_polytope_hash(correlated))
    )
    return max(rate - 3 * math.sqrt(rate * (1 - rate) / _TRIALS), 0.5**bits)
