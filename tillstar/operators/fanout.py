"""Join rows that are repeated across several join keys without shuffling every copy."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstar.operators.joins import is_broadcastable, lookup_join
from tillstar.schemas import struct_of
from tillstar.scratch import spool

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BUFFER_BYTES = 32 << 20
# Keep bundles small so a hot key list still appears in enough of them to be salted.
_ROWS_PER_BUNDLE = 16
_KEYS_PER_BUNDLE = 1024


def fanned_out_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup_join` optimised for consecutive rows that differ only in ``key``.

    These rows are shuffled as bundles: a list of keys plus the rows repeated for each key. Each
    distinct key list is looked up once, and bundles are exploded after the last shuffle. Any other
    row order gives the same result, but produces smaller bundles.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, key)
    payload_schema = struct_of(
        **{field.name: field.dataType for field in df.drop(key).schema}
    )
    schema = struct_of(
        _keys=ArrayType(df.schema[key].dataType), _rows=ArrayType(payload_schema)
    )
    bundles = df.mapInArrow(partial(_bundle_batches, key), schema)
    # Bundle boundaries depend on how the input is read, so materialise the bundles once.
    bundles = spool(
        bundles.withColumn("_keys", F.sort_array("_keys")), compression="zstd"
    )
    key_lists = bundles.select("_keys").distinct()
    key_lists = spool(key_lists.withColumn("_list", F.monotonically_increasing_id()))
    key_matches = lookup_join(
        key_lists.select("_list", F.explode("_keys").alias(key)), lookup_df, key
    )
    matches = F.collect_list(F.struct(*lookup_df.columns)).alias("_matches")
    list_matches = lookup_join(
        key_matches.groupBy("_list").agg(matches), key_lists, "_list"
    ).drop("_list")
    return (
        lookup_join(bundles, spool(list_matches, compression="zstd"), "_keys")
        .select(F.inline("_rows"), "_matches")
        .select(*payload_schema.names, F.inline("_matches"))
        .select(*df.columns, *lookup_df.drop(key).columns)
    )


def _bundle_batches(key: str, batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(_collapse_runs(batch, key))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _bundle_runs(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _bundle_runs(pa.concat_batches(buffer))


def _collapse_runs(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Collapse consecutive rows that differ only in ``key`` into one row with a list of keys."""
    payload = batch.drop_columns(key)
    is_start = np.zeros(len(batch), bool)
    for column in payload.columns:
        is_start[1:] |= np.diff(_dictionary_encode(column)) != 0
    offsets = _split_offsets(is_start, _KEYS_PER_BUNDLE)
    # Copy the keys, since a reference to the column would keep the whole batch in memory.
    keys = pa.ListArray.from_arrays(offsets, pa.concat_arrays([batch[key]]))
    return pa.record_batch(
        {"keys": keys, "row": payload.take(offsets[:-1]).to_struct_array()}
    )


def _bundle_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort runs by their first key and merge adjacent runs with identical key lists."""
    runs = runs.take(pc.sort_indices(pc.list_element(runs["keys"], 0)))
    key_offsets = runs["keys"].offsets.to_numpy()
    codes = _dictionary_encode(runs["keys"].flatten())
    lengths = np.diff(key_offsets)
    prev_indices = np.maximum(
        np.arange(len(codes), dtype=np.int32) - np.repeat(lengths, lengths), 0
    )
    is_start = np.logical_or.reduceat(codes != codes[prev_indices], key_offsets[:-1])
    is_start[1:] |= np.diff(lengths) != 0
    offsets = _split_offsets(is_start, _ROWS_PER_BUNDLE)
    rows = pa.ListArray.from_arrays(offsets, runs["row"])
    return pa.record_batch({"_keys": runs["keys"].take(offsets[:-1]), "_rows": rows})


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Return the dictionary index of each value, with all nulls sharing one index."""
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _split_offsets(is_start: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets of the runs marked by ``is_start``, splitting runs over ``max_length``."""
    indices = np.arange(len(is_start))
    index_in_run = indices - np.maximum.accumulate(indices * is_start)
    return np.append(indices[index_in_run % max_length == 0], len(indices)).astype(
        np.int32
    )
