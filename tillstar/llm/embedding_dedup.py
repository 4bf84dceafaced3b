"""Deduplicate embeddings by cosine similarity, with binary-code filtering and exact verification.

1. Exact duplicates collapse into one node, which is encoded once. Large near-duplicate clusters
   form cliques, whose members are guaranteed to match and are only compared with other nodes.
2. LSH assigns the codes to buckets (``cells``) in enough independent tables for the target recall.
   Skewed buckets are salted into strips, and each pair of strips forms a tile of bounded size.
3. Within a tile, confidence bounds on the estimated cosines prune nearly all pairs.
4. Only nodes in a candidate pair are joined to their vectors to compute the exact cosine. A tile
   emits link counts and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.binary_codes import Codes, random_rotation
from tillstar.llm.cells import Cells
from tillstar.llm.cliques import NO_CLIQUE, Cliques
from tillstar.llm.components import UnionFind, with_component_ids
from tillstar.llm.samples import sample_bottom_k
from tillstar.llm.texts import Strings
from tillstar.operators.joins import semi_join_ids, lookup_join
from tillstar.scratch import spool

_CODES_SCHEMA = (
    "signs binary, factor float, query binary, step float, cells array<bigint>"
)
_TILE_COLUMNS = ["table", "cell", "low_strip", "high_strip"]
_TILE_KEYS_SCHEMA = (
    "table int, cell bigint, low_strip int, high_strip int, strip int, node bigint"
)
# Sample size and minimum sampled members per clique. Missing a clique only affects performance.
_CLIQUE_SAMPLE, _LEAST_SAMPLED = 2048, 4


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    deviations: float = 4.5,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose double-precision cosine is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the minimum ID in
    its connected component) and ``kept``. There are no false positives. A pair at the threshold
    shares an LSH bucket with probability ``recall``, and closer pairs with higher probability. It
    is then missed only if its estimate is ``deviations`` standard deviations too low. Buckets hold
    about ``cell_size`` nodes.

    Null, empty and zero vectors, and those with a null or non-finite element, never match; nor do
    vectors of different dimensions. Duplicate rows match each other. A null ID is never chosen to
    represent a component and is not kept. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    # Keep float32 input as is to halve the shuffle size. Tasks upcast it losslessly.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"),
        _digest(vector).alias("digest"),
        vector.alias("vector"),
    )
    num_rows = vectors.count()
    strip_size = 2 * cell_size
    cliques = _find_large_cliques(hashed, threshold, strip_size / max(num_rows, 1))
    lsh = Cells.sized(num_rows / cell_size, threshold, recall, seed)
    search = _SimilaritySearch(lsh, threshold, deviations, seed)
    deduplicated = (
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("vec_id"), F.count("*"), F.first("vector"))
        .toDF("digest", "first_id", "copies", "vector")
    )
    schema = f"{deduplicated.schema.toDDL()}, {_CODES_SCHEMA}, clique bigint"
    encoded = deduplicated.mapInArrow(partial(search.encode, cliques), schema)
    nodes = spool(encoded.withColumn("node", F.monotonically_increasing_id()))

    tiles = assign_tiles(nodes.drop(*deduplicated.columns), strip_size)
    candidates = spool(
        tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
            lambda tile: search.screen(tile), _TILE_KEYS_SCHEMA
        )
    )
    candidate_vectors = semi_join_ids(
        nodes.drop("digest", "first_id", "cells"), candidates, "node"
    )
    matches = spool(
        candidates.join(candidate_vectors.hint("merge"), "node")
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(
            lambda tile: search.confirm(tile), "node bigint, root bigint, links bigint"
        )
        .union(_links_within_cliques(nodes))
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    summaries = nodes.select("node", "digest", "first_id", "copies").join(
        degrees, "node", "left"
    )
    components = with_component_ids(summaries, matches.select("node", "root"))

    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(spool(hashed.drop("vector")), components, "digest").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _digest(vector: Column) -> Column:
    """Return the SHA-256 digest of a finite, nonzero vector, or null otherwise."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return F.when(is_valid, F.unhex(F.sha2(vector.cast("string"), 256)))


def _find_large_cliques(
    df: DataFrame, threshold: float, min_fraction: float
) -> Cliques:
    sampled_df = sample_bottom_k(
        df.drop("digest"), F.xxhash64("vec_id", "vector"), _CLIQUE_SAMPLE
    )
    sample = sampled_df.filter(_digest(F.col("vector")).isNotNull()).toArrow()
    unit_vectors = (_units(group["vector"]) for group in _split_by_dimension(sample))
    return Cliques.among(
        unit_vectors, threshold, max(min_fraction * len(sample), _LEAST_SAMPLED)
    )


def _links_within_cliques(nodes: DataFrame) -> DataFrame:
    """Return each clique member's root and its number of links to the other members' rows."""
    members = nodes.filter(F.col("clique") != NO_CLIQUE).select(
        "clique", "node", "copies"
    )
    totals = members.groupBy("clique").agg(F.min("node"), F.sum("copies"))
    members = lookup_join(members, totals.toDF("clique", "root", "rows"), "clique")
    return members.select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def assign_tiles(codes: DataFrame, strip_size: int) -> DataFrame:
    """Hash each node to a strip of its bucket per table, and replicate it to that strip's tiles.

    Strips of a bucket's largest clique (``core``) have negative IDs and never pair with each other.
    """
    members = codes.select("*", F.posexplode("cells").alias("table", "cell")).drop(
        "cells"
    )
    num_strips = F.greatest("strips", F.lit(1))
    num_core_strips = F.zeroifnull("core_strips")
    in_core = F.col("clique") == F.col("core")
    salt = F.hash("node")
    strip = F.when(in_core, -1 - F.pmod(salt, num_core_strips)).otherwise(
        F.pmod(salt, num_strips)
    )
    paired_strips = F.sequence(
        F.when(in_core, 0).otherwise(-num_core_strips), num_strips - 1
    )
    members = lookup_join(
        members, _find_skewed_cells(members, strip_size), ["table", "cell"]
    ).select(
        *members.columns, strip.alias("strip"), F.explode(paired_strips).alias("other")
    )
    tile_keys = {
        "low_strip": F.least("strip", "other"),
        "high_strip": F.greatest("strip", "other"),
    }
    return members.withColumns(tile_keys).drop("other")


def _find_skewed_cells(members: DataFrame, strip_size: int) -> DataFrame:
    """Return each skewed bucket's largest clique (``core``) and its core and other strip counts."""

    def count_strips(size: Column) -> Column:
        return F.ceil(size / strip_size).cast("int")

    clique = F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique"))
    buckets = (
        members.groupBy("table", "cell", "clique").count().groupBy("table", "cell")
    )
    buckets = buckets.agg(F.sum("count").alias("size"), F.max(clique).alias("largest"))
    core_size = F.zeroifnull("largest.count")
    return spool(
        buckets.filter(F.col("size") > strip_size).select(
            "table",
            "cell",
            F.col("largest.clique").alias("core"),
            count_strips(core_size).alias("core_strips"),
            count_strips(F.col("size") - core_size).alias("strips"),
        )
    )


def _split_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    return (batch.filter(lengths == dimension) for dimension in np.unique(lengths))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View equal-length lists or byte strings as the rows of a matrix."""
    is_list = pa.types.is_list(column.type)
    values = pc.list_flatten(column).to_numpy() if is_list else Strings.of(column).data
    return values.reshape(len(column), -1)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return Strings(matrix.ravel().view(np.uint8), offsets).to_arrow().cast(pa.binary())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale by powers of two to avoid overflow when squaring. Cosines are unchanged."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _rescale_vectors(_to_matrix(column))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search parameters and the steps that run on executors."""

    cells: Cells
    threshold: float
    deviations: float
    seed: int

    def encode(
        self, cliques: Cliques, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                self._encoded(group, cliques) for group in _split_by_dimension(batch)
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to nodes with a candidate pair that the confidence bounds cannot prune."""
        keep_mask = np.zeros(len(tile), bool)
        left, right, candidates = self._undecided(tile)
        keep_mask[left[candidates.any(axis=1)]] = keep_mask[
            right[candidates.any(axis=0)]
        ] = True
        return tile.select([*_TILE_COLUMNS, "strip", "node"]).filter(keep_mask)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact cosine and return each matched node's root and link count."""
        left, right, candidates = self._undecided(tile)
        vectors = _rescale_vectors(_to_matrix(tile["vector"]))
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = candidates & (cosines >= self.threshold)
        degrees = np.zeros(len(tile), np.int64)
        degrees[left] += is_match @ copies[right]
        degrees[right] += copies[left] @ is_match
        forest = UnionFind(len(tile))
        rows, columns = np.nonzero(is_match)
        forest.link(left[rows], right[columns])
        roots = tile["node"].take(forest.roots(np.arange(len(tile))))
        return pa.table({"node": tile["node"], "root": roots, "links": degrees}).filter(
            degrees > 0
        )

    def _encoded(self, batch: pa.RecordBatch, cliques: Cliques) -> pa.RecordBatch:
        normalized = _units(batch["vector"])
        codes = Codes.of(
            normalized @ random_rotation(normalized.shape[1], self.seed), self.seed
        )
        table_buckets = [
            self.cells.of(codes.query, table) for table in range(self.cells.tables)
        ]
        buckets = np.column_stack(table_buckets).ravel()
        offsets = np.arange(0, len(buckets) + 1, self.cells.tables, np.int32)
        new_columns = {
            "signs": _to_binary_array(codes.signs),
            "factor": codes.factor.astype(np.float32),
            "query": _to_binary_array(codes.query),
            "step": codes.step.astype(np.float32),
            "cells": pa.ListArray.from_arrays(offsets, buckets),
            "clique": cliques.of(normalized),
        }
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        )

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of the tile's two strips and a mask of candidate pairs to verify.

        To avoid double counting, a pair is assigned to the first table in which it collides. Pairs
        within a clique are excluded because they are counted separately.
        """
        nodes = tile["node"].to_numpy()
        strips = tile["strip"].to_numpy()
        low = tile["low_strip"][0].as_py()
        high = tile["high_strip"][0].as_py()
        left = np.flatnonzero(strips == low)
        right = np.flatnonzero(strips == high)
        codes = Codes(
            _to_matrix(tile["signs"]),
            tile["factor"].to_numpy(),
            _to_matrix(tile["query"]).view(np.int8),
            tile["step"].to_numpy(),
        )
        candidates = codes[left].may_reach(
            codes[right], self.threshold, self.deviations
        )
        if low == high:
            candidates &= nodes[left, None] < nodes[right]
        cliques = tile["clique"].to_numpy()
        in_clique = cliques[left] != NO_CLIQUE
        candidates[in_clique] &= cliques[left[in_clique], None] != cliques[right]
        for table in range(tile["table"][0].as_py()):
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            left = left[rows]
            right = right[columns]
            candidates = candidates[rows][:, columns]
            if not candidates.size:
                break
            buckets = self.cells.of(codes.query[np.append(left, right)], table)
            candidates &= buckets[: len(left), None] != buckets[len(left) :]
        return left, right, candidates
