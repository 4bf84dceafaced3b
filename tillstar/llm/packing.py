"""Pack documents into fixed-capacity training sequences with as few splits as possible.

Spark tokenizes the documents and builds a histogram of piece lengths. The packing plan is computed
from that histogram and gives a repeat count for each pattern of lengths. Each piece is then
assigned a slot from its rank by length, so no task has to process all pieces of a given length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import lengths_to_offsets, find_item_indices, concat_ranges
from tillstar.llm.encoding import (
    TOKEN_ID,
    CachingEncoder,
    build_safe_split_table,
    resolve_tokenizer_path,
)
from tillstar.llm.patterns import Pattern, plan_packing
from tillstar.llm.texts import (
    Strings,
    select_id_and_text,
    ensure_min_partitions,
    split_batches,
)
from tillstar.operators.ordered import add_row_numbers
from tillstar.scratch import spool

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k.json"


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str = TOKENIZER,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``, and the
    token ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter
    than ``capacity``. Null and empty texts produce just the EOS token. Duplicate rows and rows with
    null IDs are processed like any other document.
    ``tokenizer`` is the path of a ``tokenizers`` file, or its name in ``TOKENIZER_DIR``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    split_table = build_safe_split_table(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or CachingEncoder(tokenizer_json, split_table)
            token_ids, offsets = encoder.encode(Strings.of(batch["text"]))
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            yield _split_into_pieces(batch["doc_id"], token_ids, lengths, capacity)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return ensure_min_partitions(select_id_and_text(docs)).mapInArrow(tokenize, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add a ``sequence_id`` and a gapless ``offset`` to rows whose ``length`` is 1 to ``capacity``.

    Sequence IDs start at 0. Pieces of equal length are interchangeable and are assigned to slots
    in order of their row hash. Empty input returns no rows.
    """
    row = F.struct(pieces.drop("sequence_id", "offset").columns)
    materialized_df = spool(
        pieces.select(
            F.monotonically_increasing_id().alias("key"),
            F.col("length").cast("bigint"),
            F.xxhash64(row).alias("draw"),
            row.alias("row"),
        )
    )
    slots = _slot_runs(plan_packing(_length_histogram(materialized_df, capacity)))
    ranked_df = add_row_numbers(
        materialized_df.drop("row"), ["length", "draw", "key"], "rank"
    ).rows
    assignments_df = ranked_df.select("key", "rank").mapInArrow(
        partial(_look_up_slots, slots), "key bigint, sequence_id bigint, offset bigint"
    )
    return materialized_df.join(assignments_df.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    piece_idx = concat_ranges(0, counts)
    ends = lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    piece_bytes = Strings(
        token_ids.view(np.uint8), lengths_to_offsets(ends - starts) * TOKEN_ID.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": piece_bytes.to_arrow().cast(pa.binary()),
        }
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _slot_runs(plan: Counter[Pattern]) -> np.ndarray:
    """Return sorted rows of (length, first sequence ID, offset, slots per sequence, repeats)."""
    slots, sequence_id = [], 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, count in pattern:
            slots.append((length, sequence_id, offset, count, repeats))
            offset += length * count
        sequence_id += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def _look_up_slots(
    slots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    length, first_sequence, first_offset, count, repeats = slots.T
    first_rank = lengths_to_offsets(count * repeats) + 1
    for batch in batches:
        ranks = batch["rank"].to_numpy()
        run_idx = find_item_indices(first_rank, ranks)
        repeat_idx, slot_idx = np.divmod(ranks - first_rank[run_idx], count[run_idx])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "sequence_id": first_sequence[run_idx] + repeat_idx,
                "offset": first_offset[run_idx] + slot_idx * length[run_idx],
            }
        )
