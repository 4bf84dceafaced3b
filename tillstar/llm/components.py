"""Group near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.scratch import spool


class UnionFind:
    """Task-local union-find that reduces any number of edges to one per node."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            np.minimum.at(self._parent, left, right)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, the smallest node in its component."""
        while True:
            parents = self._parent[nodes]
            grandparents = self._parent[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parent[nodes] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has two node columns. Also adds the minimum
    node as ``component``, which distinguishes components even when IDs are null or duplicated.
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = spool(labelled.withColumn("component", F.coalesce("component", "node")))
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return spool(lookup_join(labelled, min_ids, "component"))
