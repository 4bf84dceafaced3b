"""Count item co-occurrences across baskets, using square tiles of the co-occurrence matrix.

The matrix is symmetric, so only upper-triangular tiles are computed. A skewed tile, with more than
one task's share of the work, is salted by basket, and its partial counts are summed by row band.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint, checkpoint_with_metrics, spool
from tillstar.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Key = tuple[pa.Scalar, ...]

_TILE_COLUMNS = ["row_block", "column_block"]
_CELL_SCHEMA = "number long, partner_number long, shared long"
_BAND_SCHEMA = "first_row long, first_column long, counts binary"
_BAND_ROWS, _BASKETS_PER_STEP = 128, 1024
# Matrix multiplication processes about this many cells in the time it takes to count one pair.
_MATMUL_SPEEDUP = 1000


def count_cooccurrences(
    basket_items: DataFrame, tile_size: int, min_shared: int, best: int | None
) -> DataFrame:
    """Return ``number, partner_number, shared`` for pairs in at least ``min_shared`` baskets.

    ``basket_items`` contains the item ``number`` and the basket key columns. Pairs are emitted in
    both directions. If ``best`` is set, each tile emits only that many top partners per item,
    breaking ties by the lowest item number.
    """
    basket_keys = basket_items.drop("number").columns
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    basket_blocks = checkpoint(
        basket_items.groupBy(
            *basket_keys, F.floor(F.col("number") / tile_size).alias("block")
        ).agg(F.collect_list((F.col("number") % tile_size).cast("int")).alias("slots"))
    )
    row_blocks = basket_blocks.toDF(*basket_keys, _TILE_COLUMNS[0], "rows")
    column_blocks = basket_blocks.toDF(*basket_keys, _TILE_COLUMNS[1], "columns")
    block_pairs = lookup_join(row_blocks, column_blocks, basket_keys, "inner").filter(
        F.col(_TILE_COLUMNS[0]) <= F.col(_TILE_COLUMNS[1])
    )
    pair_count = F.sum(F.size("rows").cast("double") * F.size("columns")).alias("work")
    tiles, metrics = checkpoint_with_metrics(
        block_pairs.groupBy(*_TILE_COLUMNS).agg(pair_count), work=F.sum("work")
    )
    num_splits = (
        F.ceil(F.col("work") * num_partitions / (metrics["work"] or 1))
        .cast("int")
        .alias("parts")
    )
    block_pairs = lookup_join(
        block_pairs,
        tiles.select(*_TILE_COLUMNS, num_splits).filter(F.col("parts") > 1),
        _TILE_COLUMNS,
    )
    salt = F.pmod(F.hash(*basket_keys), F.coalesce("parts", F.lit(1)))
    block_pairs = block_pairs.withColumn(
        "task",
        (F.pmod(F.hash(*_TILE_COLUMNS), F.lit(num_partitions)) + salt) % num_partitions,
    )

    counter = _TileCounter(tile_size, min_shared, best)
    unsalted_groups, salted_groups = (
        block_pairs.filter(F.col("parts").isNull() == is_unsalted)
        .select(*_TILE_COLUMNS, "task", "rows", "columns")
        .repartitionById(num_partitions, "task")
        .groupBy(*_TILE_COLUMNS, "task")
        for is_unsalted in (True, False)
    )
    bands = _apply_to_group_batches(salted_groups, counter.partial_counts, _BAND_SCHEMA)
    merged_counts = _apply_to_group_batches(
        bands.groupBy("first_row", "first_column"), counter.summed_counts, _CELL_SCHEMA
    )
    return spool(
        _apply_to_group_batches(
            unsalted_groups, counter.final_counts, _CELL_SCHEMA
        ).union(merged_counts)
    )


def _apply_to_group_batches(
    groups: GroupedData, func: Callable[[Key, Batches], Batches], schema: str
) -> DataFrame:
    # Spark only streams a group's batches to a plain function with these type annotations.
    def apply(key: Key, batches: Batches) -> Batches:
        return func(key, batches)

    return groups.applyInArrow(apply, schema)


@dataclass(frozen=True)
class _TileCounter:
    """Tile aggregation functions that run on executors."""

    size: int
    min_shared: int
    best: int | None

    def final_counts(self, tile_key: Key, batches: Batches) -> Batches:
        yield from self._cells(self._count(batches), *self._corner(tile_key))

    def partial_counts(self, tile_key: Key, batches: Batches) -> Batches:
        counts, (first_row, first_column) = self._count(batches).astype(
            np.int64
        ), self._corner(tile_key)
        band_starts = range(0, self.size, _BAND_ROWS)
        yield pa.record_batch(
            {
                "first_row": [first_row + start for start in band_starts],
                "first_column": [first_column] * len(band_starts),
                "counts": [
                    counts[start : start + _BAND_ROWS].tobytes()
                    for start in band_starts
                ],
            }
        )

    def summed_counts(self, band_key: Key, batches: Batches) -> Batches:
        buffers = (
            partial.as_buffer() for batch in batches for partial in batch["counts"]
        )
        counts = sum(np.frombuffer(buffer, np.int64) for buffer in buffers).reshape(
            -1, self.size
        )
        yield from self._cells(counts, band_key[0].as_py(), band_key[1].as_py())

    def _corner(self, tile_key: Key) -> tuple[int, int]:
        return tile_key[0].as_py() * self.size, tile_key[1].as_py() * self.size

    def _count(self, batches: Batches) -> np.ndarray:
        """Count a tile, using matrix multiplication for dense chunks and pairs for sparse ones.

        Counts use the smallest dtype that fits the basket count, to keep the tile in the CPU cache.
        """
        counts = np.zeros((self.size, self.size), np.uint8)
        basket_count = 0
        for batch in batches:
            basket_count += len(batch)
            counts = counts.astype(np.min_scalar_type(basket_count), copy=False)
            for start in range(0, len(batch), _BASKETS_PER_STEP):
                chunk = batch.slice(start, _BASKETS_PER_STEP)
                rows, columns = chunk["rows"], chunk["columns"]
                pair_count = np.diff(rows.offsets).astype(np.int64) @ np.diff(
                    columns.offsets
                )
                if pair_count * _MATMUL_SPEEDUP > len(chunk) * counts.size:
                    chunk_counts = self._indicators(rows).T @ self._indicators(columns)
                    counts += chunk_counts.astype(counts.dtype)
                else:
                    np.add.at(
                        counts.ravel(),
                        self._pair_cells(rows, columns),
                        counts.dtype.type(1),
                    )
        return counts

    def _pair_cells(self, rows: pa.ListArray, columns: pa.ListArray) -> np.ndarray:
        """Return the flattened tile index of every item pair in each basket."""
        partners = columns.take(pc.list_parent_indices(rows))
        row_offsets = rows.flatten().to_numpy().astype(np.int64) * self.size
        flat_indices = np.repeat(row_offsets, np.diff(partners.offsets))
        flat_indices += partners.flatten().to_numpy()
        return flat_indices

    def _indicators(self, item_indices: pa.ListArray) -> np.ndarray:
        indicators = np.zeros((len(item_indices), self.size), np.float32)
        indicators[
            pc.list_parent_indices(item_indices).to_numpy(),
            item_indices.flatten().to_numpy(),
        ] = 1
        return indicators

    def _cells(self, counts: np.ndarray, first_row: int, first_column: int) -> Batches:
        if first_row < first_column:
            yield self._results(counts.T, first_column, first_row)
        else:
            np.fill_diagonal(counts[:, first_row - first_column :], 0)
        yield self._results(counts, first_row, first_column)

    def _results(
        self, counts: np.ndarray, first_row: int, first_column: int
    ) -> pa.RecordBatch:
        if self.best is None or self.best >= counts.shape[1]:
            rows, columns = np.nonzero(counts >= self.min_shared)
        else:
            rows, columns = self._best_cells(counts)
        arrays = [
            first_row + rows,
            first_column + columns,
            counts[rows, columns].astype(np.int64),
        ]
        return pa.record_batch(arrays, ["number", "partner_number", "shared"])

    def _best_cells(self, counts: np.ndarray) -> np.ndarray:
        """Return indices of up to ``best`` top counts per row, breaking ties by lowest column."""
        rows = np.flatnonzero(counts.max(axis=1) >= self.min_shared)
        remaining = np.ascontiguousarray(counts[rows])
        row_indices = np.arange(len(rows))
        selected = [np.empty((2, 0), np.int64)]
        for _ in range(self.best):
            columns = remaining.argmax(axis=1)
            meets_threshold = remaining[row_indices, columns] >= max(self.min_shared, 1)
            if not meets_threshold.any():
                break
            selected.append(np.stack([rows[meets_threshold], columns[meets_threshold]]))
            remaining[row_indices, columns] = 0
        return np.concatenate(selected, axis=1)
