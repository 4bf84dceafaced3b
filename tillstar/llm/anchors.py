"""Prefilter a corpus to candidate duplicate windows, with no false negatives.

A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash among its k-grams.
Identical windows have the same anchor, and adjacent windows usually share one. Counting anchors
across the corpus therefore takes one record per *span* of consecutive windows, and a span with a
unique anchor contains no duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    spans_to_mask,
    find_runs,
    mix64,
    window_hashes,
    window_minima,
)
from tillstar.llm.blocks import Block, Blocks
from tillstar.llm.parcels import MessageCodec, Records

# Anchors are identified by bucket and tag. Tag collisions only cause false positives.
_ANCHOR_COUNT_CODEC = MessageCodec(tag=pa.uint32(), count=pa.uint16())
_SHARED_ANCHOR_CODEC = MessageCodec(tag=pa.uint32(), crowded=pa.bool_())
_TAG_BITS = 32
# Hash windows in batches of this size so that the arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Stretches:
    """Spans of ``count`` consecutive windows that begin at ``start`` and share an ``anchor``."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Stretches":
        return type(self)(self.start[index], self.count[index], self.anchor[index])

    def __add__(self, other: "Stretches") -> "Stretches":
        return type(self)(*map(np.append, vars(self).values(), vars(other).values()))

    def keys(self, num_buckets: int) -> np.ndarray:
        """Return a key per anchor, with the bucket in the high 32 bits and the tag in the low 32."""
        return self.buckets(num_buckets) << _TAG_BITS | self.tags()

    def buckets(self, num_buckets: int) -> np.ndarray:
        return (self.anchor >> _TAG_BITS) % np.uint64(num_buckets)

    def tags(self) -> np.ndarray:
        return self.anchor.astype(np.uint32)


def compute_anchored_spans(
    symbols: np.ndarray, offsets: np.ndarray, width: int, *, split_periodic: bool
) -> Stretches:
    """Group windows of ``width`` symbols into spans, skipping those that cross text boundaries.

    The anchor is constant over periodic text, so a span can contain the same window twice.
    ``split_periodic`` splits such spans, so duplicates within a text are also detected.
    """
    kgram_size = (width + 1) // 2
    start_limits = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    is_window_start = spans_to_mask(offsets[:-1], start_limits, len(symbols))
    num_windows = max(len(symbols) - width + 1, 0)
    starts = [np.empty(0, np.int64)]
    minima = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOWS_PER_STEP):
        low = max(batch_start - 1, 0)
        high = min(batch_start + _WINDOWS_PER_STEP, num_windows)
        kgram_hashes = window_hashes(symbols[low : high + width - 1], kgram_size) | 1
        minimizers = (
            window_minima(kgram_hashes, width - kgram_size + 1)
            * is_window_start[low:high]
        )
        is_span_end = minimizers[:-1] != minimizers[1:]
        if split_periodic:
            is_span_end |= minimizers[:-1] == kgram_hashes[: len(is_span_end)]
        local_starts = np.flatnonzero(np.append(batch_start == 0, is_span_end))
        starts.append(local_starts + low)
        minima.append(minimizers[local_starts])
    starts = np.concatenate(starts)
    minima = np.concatenate(minima)
    return Stretches(starts, np.diff(starts, append=num_windows), mix64(minima))[
        minima != 0
    ]


def find_shared_anchors(
    blocks: Blocks,
    get_spans: Callable[[Block], Stretches],
    hot_key_threshold: float = np.inf,
) -> DataFrame:
    """Count anchors across the corpus and route repeated ones back to the blocks containing them.

    Anchors that occur in more than ``hot_key_threshold`` spans are flagged as ``crowded``.
    """
    num_buckets = blocks.count

    def count_block_anchors(block: Block) -> Records:
        keys = np.sort(get_spans(block).keys(num_buckets))
        run_starts, counts = find_runs(keys)
        counts = np.minimum(counts, np.iinfo(np.uint16).max)
        return {
            "address": keys[run_starts] >> _TAG_BITS,
            "tag": keys[run_starts],
            "count": counts,
        }

    def merge_counts(messages: pa.Table) -> Records:
        records = _ANCHOR_COUNT_CODEC.unpack(messages)
        order = np.argsort(records.tag)
        run_starts, run_lengths = find_runs(records.tag[order])
        totals = np.repeat(
            np.add.reduceat(records.count[order], run_starts, dtype=np.int64),
            run_lengths,
        )
        shared_indices = order[totals > 1]
        totals = totals[totals > 1]
        return {
            "address": records.sender[shared_indices],
            "tag": records.tag[shared_indices],
            "crowded": totals > hot_key_threshold,
        }

    return blocks.gather(
        blocks.visit(count_block_anchors, _ANCHOR_COUNT_CODEC),
        merge_counts,
        _SHARED_ANCHOR_CODEC,
    )


def filter_shared_spans(
    spans: Stretches, messages: pa.Table, num_buckets: int
) -> tuple[Stretches, np.ndarray]:
    """Return the spans with a shared anchor, along with their ``crowded`` (hot key) flags.

    ``messages`` is the output of :func:`find_shared_anchors` for this block.
    """
    shared_anchors = _SHARED_ANCHOR_CODEC.unpack(messages)
    keys = shared_anchors.sender.astype(np.uint64) << _TAG_BITS | shared_anchors.tag
    match_indices = (
        pc.index_in(spans.keys(num_buckets), pa.array(keys)).fill_null(-1).to_numpy()
    )
    return (
        spans[match_indices >= 0],
        shared_anchors.crowded[match_indices[match_indices >= 0]],
    )
