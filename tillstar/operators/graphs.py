"""Connected components and PageRank over DataFrames of edges."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_with_metrics, spool
from tillstar.session import get_shuffle_partitions

# Minimum shard size for a hub's outgoing edges. Shards otherwise hold half an average partition.
_SMALLEST_SHARD = 10_000
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its component, returning ``node, component``.

    ``edges`` must have two columns. The minimum node of each component is omitted from the output.
    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which takes about log n iterations for a chain of n nodes.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = spool(_contract_edge_batches(edges.where(F.col("high") != F.col("low"))))
    while not _is_star_forest(edges):
        edges = spool(_small_star(spool(_large_star(edges))))
    return edges.toDF("node", "component")


def _contract_edge_batches(edges: DataFrame) -> DataFrame:
    """Contract the components within each Arrow batch to stars to reduce the iteration count."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(batch.to_numpy().ravel(), sort=True)
            endpoints = codes.reshape(-1, 2)
            root = np.arange(len(nodes))
            while np.any(root[endpoints[:, 0]] != root[endpoints[:, 1]]):
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while np.any(root[root] != root):
                    root = root[root]
            stars = pd.DataFrame({"high": nodes, "low": nodes[root]})
            yield stars[root != np.arange(len(nodes))]

    # Connected nodes often have nearby ids, so sorting tends to put them in the same batch.
    sorted_edges = edges.orderBy("low", "high")
    return sorted_edges.mapInPandas(contract, edges.schema)


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup_join(edges, _get_min_neighbours(edges, "low"), "low")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined_df = lookup_join(edges, _get_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, returning ``node, in_weight, score`` with scores summing to 1.

    ``edges`` has columns ``source, target, weight``; a zero-weight edge only adds its nodes to the
    graph. Restarts and the scores of dangling nodes are distributed uniformly. ``tolerance`` bounds
    the relative error of each score.
    """
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    edges, metrics = checkpoint_with_metrics(edges, size=F.count("*"))
    shard_size = max(_SMALLEST_SHARD, metrics["size"] // (2 * num_partitions))
    nodes, metrics = checkpoint_with_metrics(
        _aggregate_node_weights(edges, shard_size),
        nodes=F.count("*"),
        has_hubs=F.max("shards") > 1,
    )
    if not metrics["nodes"]:
        return nodes.select("node", "in_weight", F.lit(0.0).alias("score"))
    # Partition and cache the links once, so each iteration only shuffles the ranks.
    partition_cols = ["source", "shard"] if metrics["has_hubs"] else ["source"]
    links = (
        _build_sharded_links(edges, nodes)
        .repartition(num_partitions, *partition_cols)
        .persist()
    )
    try:
        step = partial(_update_ranks, links, partition_cols, damping)
        scores = _iterate_until_converged(
            nodes, metrics["nodes"], step, damping, tolerance
        )
    finally:
        links.unpersist()
    return nodes.join(scores, "id").select("node", "in_weight", "score")


def _iterate_until_converged(
    nodes: DataFrame, count: int, step: Callable, damping: float, tolerance: float
) -> DataFrame:
    """Apply ``step`` until the ranks converge to within ``tolerance``.

    A change of at most ``e * restart`` bounds each rank's relative error by e. So does a change of
    at most ``e * rank / decay_steps``, where ``decay_steps`` is the number of iterations for a
    perturbation to decay. The two bounds add, and normalising can double their sum, so e is
    ``tolerance / 4``.
    """
    decay_steps = math.log(count / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    ranks = nodes.select("id", "shards", F.lit(1.0).alias("rank"))
    rank = F.col("rank")
    restart = 1 - damping
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = step(ranks, restart)
        ranks, metrics = checkpoint_with_metrics(
            ranks,
            change=F.max(
                F.abs(F.col("previous") - rank) / (restart + rank / decay_steps)
            ),
            total=F.sum(rank),
            passed_on=F.sum(F.when(F.col("shards") > 0, rank).otherwise(0.0)),
        )
        if metrics["change"] <= tolerance / 4:
            return ranks.select("id", (rank / metrics["total"]).alias("score"))
        # Normalised scores do not depend on the restart value. Use the one that preserves the
        # total rank, since it converges fastest.
        restart = (metrics["total"] - damping * metrics["passed_on"]) / count


def _aggregate_node_weights(edges: DataFrame, shard_size: int) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    is_source = F.col("end") == 0
    totals = endpoints.groupBy("node").agg(
        F.sum(F.when(is_source, 0).otherwise(F.col("weight"))).alias("in_weight"),
        F.sum(F.when(is_source, F.col("weight"))).alias("out_weight"),
        F.ceil(F.count_if(is_source & (F.col("weight") > 0)) / shard_size).alias(
            "shards"
        ),
    )
    return totals.withColumn("id", F.monotonically_increasing_id())


def _build_sharded_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each edge to node ids, adding its shard and its share of the source's rank.

    Each node also gets a zero-weight self-loop that propagates its shard count, which avoids
    joining back to the nodes on every iteration.
    """
    sources = nodes.select(F.col("node").alias("source"), "id", "out_weight", "shards")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    weighted_edges = edges.where(F.col("weight") > 0)
    links = lookup_join(
        lookup_join(weighted_edges, sources, "source"), targets, "target"
    ).select(
        F.col("id").alias("source"),
        F.pmod(F.xxhash64("target_id"), "shards").alias("shard"),
        F.col("target_id").alias("target"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
        F.lit(None).cast("bigint").alias("own_shards"),
    )
    return links.union(nodes.select("id", F.lit(0), "id", F.lit(0.0), "shards"))


def _update_ranks(
    links: DataFrame,
    placement: list[str],
    damping: float,
    ranks: DataFrame,
    restart: float,
) -> DataFrame:
    shards = F.sequence(F.lit(0), F.greatest(F.col("shards") - 1, F.lit(0)))
    source_ranks = ranks.select(
        F.col("id").alias("source"), F.explode(shards).alias("shard"), "rank"
    )
    return (
        links.join(source_ranks.hint("shuffle_hash"), placement)
        .groupBy(F.col("target").alias("id"))
        .agg(
            F.max("own_shards").alias("shards"),
            (restart + damping * F.sum(F.col("rank") * F.col("share"))).alias("rank"),
            F.max(F.when(F.col("own_shards").isNotNull(), F.col("rank"))).alias(
                "previous"
            ),
        )
    )
