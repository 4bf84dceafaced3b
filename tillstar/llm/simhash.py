"""Near-duplicate detection using SimHash and exact range search in vantage-point trees.

The upper levels of a tree partition the distinct fingerprints into shards. Each fingerprint has one
primary shard, and those near a boundary are replicated to shards that the triangle inequality
cannot rule out. Each shard builds a local tree over its primary fingerprints and queries it with
both primaries and replicas. This runs once for each half of the bits; see :mod:`.vantage` for why.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, product, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import find_runs
from tillstar.llm.components import UnionFind, with_component_ids
from tillstar.llm.samples import sample_bottom_k
from tillstar.llm.texts import (
    Strings,
    Words,
    select_id_and_text,
    ensure_min_partitions,
    coalesce_empty,
    split_batches,
)
from tillstar.llm.vantage import HALF_MASKS, VantageTree, hamming_distance
from tillstar.operators.joins import lookup_join
from tillstar.scratch import spool
from tillstar.session import get_shuffle_partitions

SHINGLE_SEED = 42
SHARD_SIZE = 1 << 20

# Shard boundaries come from a sample of at most 64 * 2^14 fingerprints, which only affects balance.
_SAMPLE_PER_SHARD, _MOST_SHARD_LEVELS = 64, 14
_SMALLEST_SHARD, _LEAF_SIZE = 2048, 128
_SHINGLES_PER_STEP = 1 << 16
_QUERIES_PER_STEP = 1 << 13
_PAIRS_PER_STEP = 1 << 17


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` for every row.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all words of a shorter
    text. A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting
    duplicates. Null, empty and blank texts have fingerprint 0.
    """
    return _with_fingerprints(select_id_and_text(docs), shingle_words)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for every
    row, including duplicates. Texts without words form one component. Rows with a null id are
    matched as usual but never supply the component id. Empty input returns no rows. ``shard_size``
    is the approximate number of distinct fingerprints per task and does not affect the result.
    """
    fingerprints = spool(simhash_fingerprints(docs, shingle_words))
    return group_fingerprints(fingerprints, max_distance, shard_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` component, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    # Plain non-null key columns let the join and the deduplication share one shuffle.
    dedup_keys = {
        "lacks_id": F.col("doc_id").isNull(),
        "rank": F.zeroifnull(F.col("doc_id").cast("bigint")),
        "content": F.xxhash64(coalesce_empty(F.col("text"))),
    }
    fingerprints = spool(
        _with_fingerprints(
            select_id_and_text(docs).withColumns(dedup_keys), shingle_words
        )
    )
    groups = _with_groups(fingerprints, max_distance, SHARD_SIZE).groupBy("component")
    canonical_keys = groups.agg(F.min(F.struct(*dedup_keys)).alias("first")).select(
        "first.*"
    )
    key_cols = [expr.alias(name) for name, expr in dedup_keys.items()]
    keyed_docs = docs.select(*key_cols, F.struct("*").alias("row"))
    canonical_docs = keyed_docs.join(
        canonical_keys.hint("shuffle_hash"), list(dedup_keys), "semi"
    )
    return canonical_docs.dropDuplicates(list(dedup_keys)).select("row.*")


def group_fingerprints(
    df: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    return _with_groups(df, max_distance, shard_size).drop("component")


def _with_groups(df: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    by_node = df.groupBy(F.col("fingerprint").alias("node"))
    nodes = spool(by_node.agg(F.min("doc_id").alias("first_id")))
    route = partial(
        _route_to_shards, _build_shard_trees(nodes, shard_size), max_distance
    )
    edges = (
        nodes.select("node")
        .mapInArrow(route, "shard int, visits boolean, node bigint")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "shard")
        .sortWithinPartitions("shard", "visits")
        .mapInArrow(partial(_search_shards, max_distance), "node bigint, root bigint")
    )
    groups = with_component_ids(nodes, spool(edges))
    groups = groups.select(
        F.col("node").alias("fingerprint"), "component", "component_id"
    )
    return lookup_join(df, groups, "fingerprint")


def _with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(text.lower() for text in Strings.of(batch["text"]))
            simhash = partial(_compute_simhash, words, shingle_words)
            bits = b"".join(
                map(simhash, words.offsets[:-1].tolist(), words.offsets[1:].tolist())
            )
            fingerprints = pa.array(np.frombuffer(bits, np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    schema = (
        df.drop("text").withColumn("fingerprint", F.lit(None).cast("bigint")).schema
    )
    return ensure_min_partitions(df).mapInArrow(fingerprint_batches, schema)


def _compute_simhash(words: Words, shingle_words: int, first: int, end: int) -> bytes:
    width = min(shingle_words, end - first)
    num_shingles = end - first - width + 1 if width else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_STEP):
        starts = np.arange(
            first + offset, first + min(offset + _SHINGLES_PER_STEP, num_shingles)
        )
        hashes = map(
            xxh64_intdigest, words.phrases(starts, starts + width), repeat(SHINGLE_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64, len(starts)).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _tree_depth(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))


def _build_shard_trees(nodes: DataFrame, shard_size: int) -> list[VantageTree]:
    """Build the partitioning trees no deeper than needed, since each level adds replicas."""
    count = nodes.count()
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    num_shards = max(count / shard_size, min(cores, count / _SMALLEST_SHARD))
    depth = min(_tree_depth(num_shards), _MOST_SHARD_LEVELS)
    sample = sample_bottom_k(
        nodes.select("node"), F.xxhash64("node"), _SAMPLE_PER_SHARD << depth
    )
    points = sample.toArrow()["node"].to_numpy().view(np.uint64)
    return [VantageTree.grow(points, depth, mask) for mask in HALF_MASKS]


def _steps(points: np.ndarray, size: int = _QUERIES_PER_STEP) -> Iterator[np.ndarray]:
    return (points[start : start + size] for start in range(0, len(points), size))


def _route_to_shards(
    trees: list[VantageTree], reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and to higher-numbered shards within ``reach``.

    Lower-numbered shards are skipped because each pair only needs to be compared once. Shard ids
    are interleaved across the trees.
    """
    for batch in batches:
        chunks = _steps(batch["node"].to_numpy().view(np.uint64))
        for points, (tree_index, tree) in product(chunks, enumerate(trees)):
            indices, shards = tree.within_reach(points, reach)
            primary_shards = tree.home(points)[indices]
            routed = {
                "shard": (shards * len(trees) + tree_index).astype(np.int32),
                "visits": shards != primary_shards,
                "node": points[indices].view(np.int64),
            }
            yield pa.record_batch(routed).filter(shards >= primary_shards)


def _search_shards(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's primaries in memory, then query with them and the streamed replicas."""
    for shard_id, parts in groupby(_iter_shard_groups(batches), itemgetter(0)):
        shard = None
        for is_replica, group in groupby(parts, itemgetter(1)):
            chunks = map(itemgetter(2), group)
            if not is_replica:
                shard = _Shard(
                    np.concatenate(list(chunks)),
                    HALF_MASKS[shard_id % len(HALF_MASKS)],
                    reach,
                )
                chunks = [shard.residents]
            if shard:
                yield from map(shard.links, chain.from_iterable(map(_steps, chunks)))


def _iter_shard_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        shards, is_replica, nodes = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        for start, size in zip(*find_runs(shards, is_replica)):
            yield shards[start], is_replica[start], nodes[start : start + size].view(
                np.uint64
            )


class _Shard:
    """A vantage-point tree index over a shard's primary fingerprints, stored in leaf order."""

    def __init__(self, primaries: np.ndarray, mask: np.uint64, reach: int):
        self._reach = reach
        self._tree = VantageTree.grow(
            primaries, _tree_depth(len(primaries) / _LEAF_SIZE), mask
        )
        leaves = self._tree.home(primaries)
        order = np.lexsort((primaries, leaves))
        self.residents = primaries[order]
        self._borders = np.searchsorted(
            leaves[order], np.arange((1 << self._tree.depth) + 1)
        )

    def links(self, queries: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest that connects each query to its neighbours in the index."""
        points = np.append(self.residents, queries)
        forest = UnionFind(len(points))
        for query_ids, match_ids in self._close_pairs(queries):
            forest.link(query_ids + len(self.residents), match_ids)
        roots = points[forest.roots(np.arange(len(points)))]
        edges = pa.record_batch(
            {"node": points.view(np.int64), "root": roots.view(np.int64)}
        )
        return edges.filter(points != roots)

    def _close_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        indices, leaves = self._tree.within_reach(queries, self._reach)
        order = np.argsort(leaves)
        indices, leaves = indices[order], leaves[order]
        for start, size in zip(*find_runs(leaves)):
            low, high = self._borders[leaves[start] : leaves[start] + 2]
            if low == high:
                continue
            chunk_size = _PAIRS_PER_STEP // (high - low) + 1
            for query_ids in _steps(indices[start : start + size], chunk_size):
                is_match = (
                    hamming_distance(queries[query_ids, None], self.residents[low:high])
                    <= self._reach
                )
                rows, columns = np.divmod(np.flatnonzero(is_match), high - low)
                yield query_ids[rows], columns + low
