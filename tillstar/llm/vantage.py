"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Distances between full fingerprints concentrate around 32, so a three-bit search range overlaps most
split radii and prunes little. However, two fingerprints within distance d are within d / 2 on at
least one of their 32-bit halves. Building one tree per half gives much tighter bounds, and the two
trees together still find every pair.
"""

from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import mix64

HALF_MASKS = (np.uint64(0x0000_0000_FFFF_FFFF), np.uint64(0xFFFF_FFFF_0000_0000))
_FULL_MASK = HALF_MASKS[0] | HALF_MASKS[1]
_DISTANCE_COUNT = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits in which unsigned fingerprints differ."""
    return np.bitwise_count(left ^ right)


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as a complete binary tree rooted at node 1.

    Node n routes points within ``radius[n]`` of ``vantage[n]`` to 2n, and the others to 2n + 1.
    Distances use the mask ``bits[n]``, which selects the tree's half of the fingerprint, or all
    bits if the node's points are too similar in that half for a balanced split.
    """

    depth: int
    vantage: np.ndarray
    bits: np.ndarray
    radius: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, depth: int, half_mask: np.uint64
    ) -> "VantageTree":
        """Build a tree by repeatedly bisecting ``points`` around vantage points chosen by hash."""
        points = points[np.argsort(mix64(points))]
        size = 1 << depth
        tree = cls(
            depth,
            np.zeros(size, np.uint64),
            np.full(size, half_mask),
            np.zeros(size, np.int16),
        )
        nodes = np.ones(len(points), np.int64)
        for width in (1 << level for level in range(depth)):
            occupied, first_idx = np.unique(nodes, return_index=True)
            tree.vantage[occupied] = points[first_idx]
            unbalanced_nodes = tree._set_radii(points, nodes, width)
            if len(unbalanced_nodes):
                tree.bits[unbalanced_nodes] = _FULL_MASK
                tree._set_radii(points, nodes, width)
            nodes = 2 * nodes + (tree._beyond_radius(points, nodes) > 0)
        return tree

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def within_reach(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair the index of each point with every leaf that may contain a neighbour.

        A neighbour is within ``max_distance`` overall, and within half of that on the tree's half
        of the fingerprint. By the triangle inequality, its distance to a vantage point differs from
        the query point's by at most that bound. Branches outside the bound are pruned.
        """
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margin = self._beyond_radius(points[indices], nodes)
            bound = np.where(
                self.bits[nodes] == _FULL_MASK, max_distance, max_distance // 2
            )
            inner = np.flatnonzero(margin <= bound)
            outer = np.flatnonzero(margin > -bound)
            indices = np.append(indices[inner], indices[outer])
            nodes = np.append(2 * nodes[inner], 2 * nodes[outer] + 1)
        return indices, nodes - (1 << self.depth)

    def _set_radii(
        self, points: np.ndarray, nodes: np.ndarray, width: int
    ) -> np.ndarray:
        """Set one level's radii to the median distances; return nodes skewed by more than 3:1."""
        bins = (nodes - width) * _DISTANCE_COUNT + self._distances(points, nodes)
        cum_counts = (
            np.bincount(bins, None, width * _DISTANCE_COUNT)
            .reshape(width, -1)
            .cumsum(axis=1)
        )
        imbalance = np.abs(2 * cum_counts - cum_counts[:, -1:])
        self.radius[width : 2 * width] = imbalance.argmin(axis=1)
        return width + np.flatnonzero(2 * imbalance.min(axis=1) > cum_counts[:, -1])

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage[nodes]) & self.bits[nodes])

    def _beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._distances(points, nodes) - self.radius[nodes]
