"""Document fingerprinting with content-defined chunking.

Chunks end where a rolling gear hash falls below a threshold. Boundaries depend only on nearby
bytes, so they resynchronize soon after an insertion. The threshold is strict below the normal
size and loose above it, which normalizes chunk sizes (Xia et al., "FastCDC", 2016).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstar.llm.arrays import lengths_to_offsets, find_runs, mix64
from tillstar.llm.texts import (
    Strings,
    select_id_and_text,
    ensure_min_partitions,
    apply_text_udf,
)

# The 16-bit hash shifts by one bit per byte, giving a 16-byte window.
GEAR_BITS = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class Chunker:
    """Chunk sizes in bytes. Only fingerprints made with the same sizes can be compared."""

    shortest: int = 16
    normal: int = 48
    longest: int = 255

    def __post_init__(self) -> None:
        if (
            not GEAR_BITS
            <= self.shortest
            <= self.normal
            <= self.longest
            < 1 << GEAR_BITS
        ):
            raise ValueError(
                f"sizes must rise from at least {GEAR_BITS} to below {1 << GEAR_BITS}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a text's sorted, distinct chunk hashes, with the chunk length in the low bits.

        Null and empty texts produce an empty array. Equal texts produce equal fingerprints.
        """
        return apply_text_udf(self._fingerprints, "array<bigint>", text)

    def containment(self, query: Column, reference: Column) -> Column:
        """Return the length-weighted fraction of ``query`` chunks that are also in ``reference``.

        An empty query scores 1 against an empty reference and 0 against any other.
        """
        overlap = self._weight(F.array_intersect(query, reference))
        total = self._weight(query)
        return F.coalesce(
            F.try_divide(overlap, total), (F.size(reference) == 0).cast("double")
        )

    def chunks(self, texts: Strings) -> Strings:
        """Split texts into content-defined chunks."""
        hashes = GEAR[texts.data]
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        # Entry n of each mask indicates whether byte offset n is a candidate boundary.
        cutoff = (1 << GEAR_BITS) // self.normal
        strict, loose = (
            b"\0" + (hashes < limit).tobytes() for limit in (cutoff // 2, cutoff * 2)
        )
        min_size = self.shortest
        normal_size = self.normal
        max_size = self.longest
        boundaries = [0]
        for start, stop in pairwise(texts.offsets.tolist()):
            while start < stop:
                end = strict.find(1, start + min_size, start + normal_size)
                if end < 0:
                    end = loose.find(1, start + normal_size, start + max_size)
                start = min(end if end > 0 else start + max_size, stop)
                boundaries.append(start)
        return Strings(texts.data, np.array(boundaries))

    @property
    def _length_mask(self) -> int:
        return (1 << self.longest.bit_length()) - 1

    def _weight(self, chunks: Column) -> Column:
        mask = self._length_mask
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(mask)
        )

    def _fingerprints(self, texts: Strings) -> pa.Array:
        chunks = self.chunks(texts)
        digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
        entries = digests.view(np.int64) & ~self._length_mask | chunks.lengths
        counts = np.diff(np.searchsorted(chunks.offsets, texts.offsets))
        text_ids = np.repeat(np.arange(len(texts)), counts)
        entries = entries[np.lexsort((entries, text_ids))]
        unique_idx, _ = find_runs(text_ids, entries)
        offsets = lengths_to_offsets(
            np.bincount(text_ids[unique_idx], minlength=len(texts))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries[unique_idx])


def fingerprint_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` for every row.

    Null and empty texts get an empty fingerprint. IDs pass through unchanged, including nulls and
    duplicates. Empty input returns no rows.
    """
    fingerprint = chunker.fingerprint(F.col("text")).alias("fingerprint")
    return ensure_min_partitions(select_id_and_text(docs)).select("doc_id", fingerprint)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda chunk: F.hex(chunk)), ",")
    )
