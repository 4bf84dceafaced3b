"""Text batches stored as flat buffers for vectorized processing in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    batch_bounds,
    spans_to_mask,
    lengths_to_offsets,
    find_item_indices,
    find_runs,
)

# Word delimiters for use in a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
BATCH_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def coalesce_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), coalesce_empty(F.col("text")).alias("text")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files are too few and too small to use every core."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needs_repartition = (
        estimated_bytes < parallelism * max_partition_bytes
        and 0 < len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, end in batch_bounds(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def apply_text_udf(
    func: Callable[["Strings"], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF in batches of a few MB, treating null text as empty."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(Strings.of(batch["text"])) for batch in batches])

    return F.arrow_udf(apply_in_batches, result_type)(coalesce_empty(text))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Strings:
    """Byte strings in a contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Strings":
        """Create a view of an Arrow string array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls.none()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def none(cls) -> "Strings":
        return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))

    def __add__(self, other: "Strings") -> "Strings":
        offsets = np.append(self.offsets[:-1], other.offsets + len(self.data))
        return type(self)(np.append(self.data, other.data), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Strings":
        return self.of(self.to_arrow().take(indices))

    def distinct(self) -> tuple["Strings", np.ndarray]:
        """Dictionary-encode the strings, returning distinct values in input order and codes."""
        encoded = self.to_arrow().dictionary_encode()
        return self.of(encoded.dictionary), encoded.indices.to_numpy()

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Strings":
        """Remove spans of ``data``, which must be sorted, disjoint and each within one string."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        remaining = self.data[~spans_to_mask(starts, ends, len(self.data))]
        return type(self)(remaining, self.offsets - removed_before)

    def word_starts(self) -> np.ndarray:
        """Return the offset in ``data`` of the first byte of every word."""
        is_space = is_whitespace(self.data)
        follows_boundary = np.append(True, is_space)
        follows_boundary[self.offsets] = True
        return np.flatnonzero(follows_boundary[:-1] & ~is_space)


@dataclass(frozen=True)
class Words:
    """The space-terminated words of a batch of texts, with the word offset of each text."""

    spaced: Strings
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Words":
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        word_offsets = np.append(0, np.flatnonzero(data == 0x20) + 1)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        return cls(
            Strings(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each span, joined by single spaces."""
        if not len(starts):
            return iter(())
        byte_starts = self.spaced.offsets[starts]
        byte_ends = self.spaced.offsets[ends] - 1
        base = byte_starts.min()
        data = self.spaced.data[base : byte_ends.max()].tobytes()
        return (
            data[start:end]
            for start, end in zip((byte_starts - base).data, (byte_ends - base).data)
        )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping or adjacent ones within the same text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_ids = np.cumsum(starts > np.roll(max_ends, 1))
    run_starts, run_lengths = find_runs(group_ids, find_item_indices(offsets, starts))
    return starts[run_starts], max_ends[run_starts + run_lengths - 1]


def spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans by text, with ``start`` and ``end`` relative to the start of the text."""
    base = offsets[find_item_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )
