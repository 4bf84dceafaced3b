"""Exact substring deduplication across documents using a sharded Burrows-Wheeler index.

1. Count anchors in each document block to filter out text that cannot be duplicated.
2. Partition the remaining text by anchor as short fragments, so equal strings reach the same shard.
3. In each shard, build the BWT of the fragments and expand intervals up to the minimum length. This
   groups equal strings and labels each with the smallest document id in its group.
4. In each block, remove the spans that also occur in a document with a smaller id.

Hashes are only used for routing. Every removal is based on an exact byte comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tillstar.llm.anchors import (
    Stretches,
    compute_anchored_spans,
    filter_shared_spans,
    find_shared_anchors,
)
from tillstar.llm.arrays import (
    batch_bounds,
    lengths_to_offsets,
    find_item_indices,
    concat_ranges,
    find_runs,
)
from tillstar.llm.blocks import BLOCK_BYTES, Block, Blocks
from tillstar.llm.bwt import min_label_per_window
from tillstar.llm.parcels import MessageCodec, Records
from tillstar.llm.texts import SPANS_TYPE, Strings, merge_spans, spans_by_text

_FRAGMENT_CODEC = MessageCodec(
    start=pa.uint32(),
    count=pa.uint8(),
    rank=pa.int64(),
    tag=pa.uint16(),
    is_copy=pa.bool_(),
    content=pa.binary(),
)
_DUPLICATE_CODEC = MessageCodec(start=pa.uint32(), count=pa.uint8())
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, kept binary, removed {SPANS_TYPE}"
# Index each shard in batches of about this size so that they fit in the CPU cache.
_INDEX_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = 10_000,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes found in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the ``kept`` bytes and
    the maximal ``removed`` spans, end exclusive. A span boundary can split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Duplicates within one id are kept, so duplicate rows get equal
    results. Null ids sort last, and empty input returns no rows. A task holds about ``block_bytes``
    of text at a time, or one longer document. An anchor that occurs more than ``crowd`` times is
    treated as a hot key and spread over all shards. Neither setting affects the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    blocks = Blocks(docs, block_bytes)
    shared = find_shared_anchors(
        blocks, partial(_compute_block_spans, min_length), crowd
    )
    send_fragments = partial(_send_fragments, min_length, blocks.count)
    fragments = blocks.deliver(shared, send_fragments, _FRAGMENT_CODEC)
    duplicates = blocks.gather(
        fragments, partial(_search_shard, min_length), _DUPLICATE_CODEC
    )
    return blocks.deliver(
        duplicates, partial(_remove_duplicate_spans, min_length), _RESULT_SCHEMA
    )


def _compute_block_spans(width: int, block: Block) -> Stretches:
    return compute_anchored_spans(
        block.texts.data, block.texts.offsets, width, split_periodic=False
    )


def _send_fragments(width: int, shards: int, block: Block, shared: pa.Table) -> Records:
    """Route the text of each candidate duplicate span to its anchor's shard.

    Among identical fragments in a block, only those with the smallest id include their text. A hot
    anchor can occur in any number of distinct fragments, so its windows are routed individually by
    content hash.
    """
    spans, is_hot = filter_shared_spans(
        _compute_block_spans(width, block), shared, shards
    )
    max_windows = min(width // 2 + 1, np.iinfo(np.uint8).max)
    regular, regular_duplicates = _split_local_duplicates(
        block, _split_spans(spans[~is_hot], max_windows), width
    )
    hot, hot_duplicates = _split_local_duplicates(
        block, _split_spans(spans[is_hot], max_windows), width
    )
    windows, window_duplicates = _split_local_duplicates(
        block, _split_spans(hot, 1), width
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, _extract_span_bytes(block, windows, width)), np.uint64
    )
    originals = regular + Stretches(windows.start, windows.count, hashes)
    duplicates = regular_duplicates + hot_duplicates + window_duplicates

    contents = _extract_span_bytes(block, originals, width)
    outgoing = originals + duplicates
    padding = len(duplicates.start)
    return {
        "address": np.pad(
            originals.buckets(shards), (0, padding), constant_values=block.number
        ),
        "start": outgoing.start,
        "count": outgoing.count,
        "rank": block.ranks[find_item_indices(block.texts.offsets, outgoing.start)],
        "tag": outgoing.tags(),
        "is_copy": np.arange(len(outgoing.start)) >= len(contents),
        "content": Strings(
            contents.data, np.pad(contents.offsets, (0, padding), "edge")
        ),
    }


def _split_spans(spans: Stretches, max_windows: int) -> Stretches:
    """Split spans into chunks of at most ``max_windows`` windows."""
    num_chunks = -(-spans.count // max_windows)
    parents = spans[np.repeat(np.arange(len(num_chunks)), num_chunks)]
    offsets = concat_ranges(0, num_chunks) * max_windows
    return Stretches(
        parents.start + offsets,
        np.minimum(parents.count - offsets, max_windows),
        parents.anchor,
    )


def _extract_span_bytes(block: Block, spans: Stretches, width: int) -> Strings:
    lengths = spans.count + width - 1
    max_length = lengths.max(initial=1)
    rows = sliding_window_view(np.pad(block.texts.data, (0, max_length)), max_length)[
        spans.start
    ]
    return Strings(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _split_local_duplicates(
    block: Block, spans: Stretches, width: int
) -> tuple[Stretches, Stretches]:
    """Split spans into originals and duplicates of a span with a smaller id in the same block."""
    ranks = block.ranks[find_item_indices(block.texts.offsets, spans.start)]
    distinct, codes = _extract_span_bytes(block, spans, width).distinct()
    is_duplicate = _min_per_code(ranks, codes, len(distinct))[codes] < ranks
    return spans[~is_duplicate], spans[is_duplicate]


def _min_per_code(values: np.ndarray, codes: np.ndarray, num_codes: int) -> np.ndarray:
    min_values = np.full(num_codes, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(min_values, codes, values)
    return min_values


def _search_shard(width: int, parcels: pa.Table) -> Records:
    """Find windows that also occur under a smaller id and route them to their source blocks."""
    received = _FRAGMENT_CODEC.unpack(parcels)
    duplicates = np.flatnonzero(received.is_copy)
    originals = np.flatnonzero(~received.is_copy)
    matches = [
        (
            received.sender[duplicates],
            received.start[duplicates],
            received.count[duplicates],
        )
    ]

    by_tag = originals[np.argsort(received.tag[originals], kind="stable")]
    run_starts, run_lengths = find_runs(received.tag[by_tag])
    tag_offsets = lengths_to_offsets(run_lengths)
    tag_bytes = np.add.reduceat(received.content.lengths[by_tag], run_starts)
    for low, high in batch_bounds(tag_bytes, _INDEX_BYTES):
        batch = by_tag[tag_offsets[low] : tag_offsets[high]]
        fragment_idx, window_idx, count = _find_duplicate_windows(
            received.content.take(batch), received.rank[batch], width
        )
        matches.append(
            (
                received.sender[batch[fragment_idx]],
                received.start[batch[fragment_idx]] + window_idx,
                count,
            )
        )
    senders, starts, counts = map(np.concatenate, zip(*matches))
    return {"address": senders, "start": starts, "count": counts}


def _find_duplicate_windows(
    fragments: Strings, ranks: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return runs of windows that also occur at a smaller rank, as (fragment, start, count)."""
    distinct, codes = fragments.distinct()
    labels = _min_per_code(ranks, codes, len(distinct))
    min_ranks = min_label_per_window(distinct, labels, width)
    counts = distinct.lengths - width + 1
    fragment_idx = np.repeat(np.arange(len(codes)), counts[codes])
    window_idx = concat_ranges(0, counts[codes])
    is_duplicate = (
        min_ranks[lengths_to_offsets(counts)[codes][fragment_idx] + window_idx]
        < ranks[fragment_idx]
    )
    run_starts, run_lengths = find_runs(fragment_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    return fragment_idx[run_starts], window_idx[run_starts], run_lengths


def _remove_duplicate_spans(width: int, block: Block, parcels: pa.Table) -> pa.Table:
    duplicates = _DUPLICATE_CODEC.unpack(parcels)
    offsets = block.texts.offsets
    starts = duplicates.start.astype(np.int64)
    starts, ends = merge_spans(starts, starts + duplicates.count + width - 1, offsets)
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": block.texts.lengths,
            "kept": block.texts.without(starts, ends).to_arrow().cast(pa.binary()),
            "removed": spans_by_text(starts, ends, offsets),
        }
    )
