"""Detect large cliques of near-duplicate vectors that need no pairwise comparison.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
A clique of near duplicates can therefore be counted in aggregate, like exact duplicates.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

NO_CLIQUE = -1

# Prevents rounding error from admitting a pair just below the threshold.
_MARGIN = 1e-9
# A clique ID stores the centroid index in this many low bits, and the vector dimension above them.
_CENTRE_BITS = 32


@dataclass(frozen=True)
class Cliques:
    """Unit centroids keyed by dimension, and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    least_cosine: float

    @classmethod
    def among(
        cls, samples: Iterable[np.ndarray], threshold: float, min_size: float
    ) -> "Cliques":
        """Create a clique per cluster of at least ``min_size`` rows in each unit-vector sample."""
        centroids = {
            sample.shape[1]: _find_cluster_centroids(sample, threshold, min_size)
            for sample in samples
        }
        return cls(centroids, math.sqrt((1 + threshold) / 2) + _MARGIN)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique ID of each unit vector, or ``NO_CLIQUE``."""
        dimension = unit_vectors.shape[1]
        if not len(self.centres.get(dimension, ())):
            return np.full(len(unit_vectors), NO_CLIQUE)
        cosines = unit_vectors @ self.centres[dimension].T
        nearest = cosines.argmax(axis=1) | dimension << _CENTRE_BITS
        return np.where(cosines.max(axis=1) >= self.least_cosine, nearest, NO_CLIQUE)


def _find_cluster_centroids(
    unit_vectors: np.ndarray, threshold: float, min_size: float
) -> np.ndarray:
    """Greedily cluster neighbours, highest-degree vectors first, and return the unit centroids."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for pivot in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        members = adjacency[pivot] & unassigned
        if members.sum() >= min_size:
            vector_sum = unit_vectors[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~members
    return np.reshape(centroids, (-1, unit_vectors.shape[1]))
