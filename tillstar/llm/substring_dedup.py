"""Removing repeated passages by compacting the de Bruijn graph of a corpus.

Every window of k words is an edge from the node of its first k - 1 words to that of its last. A
node is a *junction* if different edges enter or leave it, or a document begins or ends there. Text
that enters a path between two junctions has to follow it to its end, so all edges of the path occur
equally often and one decision serves them all.

1. Blocks of documents count anchors, and send on the nodes that may repeat with the edges at them.
2. Buckets find the junctions. The inner nodes of paths, which are nearly all, end here.
3. Spark counts the edges at junctions, and joins the first edge of each repeated path to its last.
4. Each path is read at its source, the place of its first occurrence, and joined to the blocks that
   hold its first edge. They remove the occurrences whose words have the source's SHA-256 digest.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tillstar.llm.anchors import (
    Stretches,
    compute_anchored_spans,
    filter_shared_spans,
    find_shared_anchors,
)
from tillstar.llm.arrays import (
    combine_hashes,
    find_item_indices,
    concat_ranges,
    find_runs,
    mix64,
    window_hashes,
)
from tillstar.llm.blocks import BLOCK_BYTES, Block, Blocks
from tillstar.llm.parcels import MessageCodec, Records
from tillstar.llm.texts import SPANS_TYPE, Words, merge_spans, spans_by_text

# A crossing is a node with its context (previous and next word), position and count in a block.
_CROSSING_CODEC = MessageCodec(
    node=pa.uint64(),
    before=pa.uint32(),
    after=pa.uint32(),
    rank=pa.int64(),
    position=pa.uint32(),
    count=pa.uint8(),
    forks=pa.bool_(),
)
_NO_WORD = 0
_EDGE_KEYS = ["node", "word"]
_EDGES_SCHEMA = (
    "node bigint, word bigint, rank bigint, block int, position bigint, count bigint"
)
_SOURCES_SCHEMA = (
    "node bigint, word bigint, block int, position bigint, length bigint, digest binary"
)
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, text string, removed {SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at an earlier position.

    Positions are ordered by document id, then by offset. Returns one row per input row: ``doc_id``,
    its ``n_words``, the remaining ``text`` with its original whitespace, and the maximal
    ``removed`` spans as end-exclusive word offsets. Windows are matched against the original input.

    Null text is treated as empty. Rows with the same id are ordered deterministically, so one copy
    of a duplicate row keeps its words; null ids sort last. Empty input returns no rows. A task
    holds about ``block_bytes`` of text at a time, or a single larger document.
    """
    if window < 3:
        raise ValueError("a window must have at least 3 words")
    blocks = Blocks(docs, block_bytes)
    width = window - 1
    shared_anchors = find_shared_anchors(
        blocks, lambda block: _Walks.of(block).stretches(width)
    )
    send = partial(_send_crossings, width, blocks.count)
    crossings = blocks.deliver(shared_anchors, send, _CROSSING_CODEC)
    out_edges = blocks.gather(
        crossings, partial(_edges_at_junctions, "after"), _EDGES_SCHEMA
    )
    in_edges = blocks.gather(
        crossings, partial(_edges_at_junctions, "before"), _EDGES_SCHEMA
    )

    paths = _compact_paths(out_edges, in_edges, width)
    sources = blocks.deliver(
        paths.withColumn("address", F.col("block")), _read_sources, _SOURCES_SCHEMA
    )
    edge_blocks = out_edges.select(
        *_EDGE_KEYS, F.col("block").alias("address")
    ).distinct()
    return blocks.deliver(
        edge_blocks.join(sources, _EDGE_KEYS),
        partial(_remove_duplicate_spans, width),
        _RESULT_SCHEMA,
    )


def _compact_paths(out_edges: DataFrame, in_edges: DataFrame, width: int) -> DataFrame:
    """Join the two ends of each repeated path to get its first edge, source and length in words.

    Both ends of a path first occur in the same document, and no two paths share an edge. Within a
    block, the n-th start therefore matches the n-th end, so one join compacts paths of any length.
    """

    def find_repeated_edges(edges: DataFrame) -> DataFrame:
        source = F.min(F.struct("rank", "block", "position")).alias("source")
        row_num = F.row_number().over(Window.partitionBy("block").orderBy("position"))
        counts = edges.groupBy(*_EDGE_KEYS).agg(source, F.sum("count").alias("count"))
        return (
            counts.filter(F.col("count") > 1)
            .select(*_EDGE_KEYS, "source.*")
            .withColumn("turn", row_num)
        )

    ends = find_repeated_edges(in_edges).select(
        "block", "turn", (F.col("position") + width).alias("end")
    )
    length = (F.col("end") - F.col("position")).alias("length")
    paths = find_repeated_edges(out_edges).join(ends, ["block", "turn"])
    return paths.select(*_EDGE_KEYS, "block", "position", length)


@dataclass(frozen=True)
class _Walks:
    """A block's documents encoded as sequences of word hashes."""

    words: Words
    symbols: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Walks":
        words = Words.of(block.texts)
        vocabulary, codes = words.spaced.distinct()
        symbols = np.fromiter(
            map(xxh32_intdigest, vocabulary), np.uint32, len(vocabulary)
        )
        return cls(words, np.maximum(symbols, _NO_WORD + 1)[codes])

    def stretches(self, width: int) -> Stretches:
        return compute_anchored_spans(
            self.symbols, self.words.offsets, width, split_periodic=True
        )

    def word_at(self, positions: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        offsets = self.words.offsets
        in_bounds = (offsets[doc_indices] <= positions) & (
            positions < offsets[doc_indices + 1]
        )
        return np.where(in_bounds, self.symbols.take(positions, mode="clip"), _NO_WORD)


def _send_crossings(
    width: int, buckets: int, block: Block, shared: pa.Table
) -> Records:
    """Route each distinct crossing of a candidate duplicate node to a bucket.

    A node with several contexts in one block is already known to be a junction. One crossing goes
    to the node's bucket to flag it, and the rest are salted by context so that a passage with many
    different contexts does not cause skew.
    """
    walks = _Walks.of(block)
    spans, _ = filter_shared_spans(walks.stretches(width), shared, buckets)
    positions = concat_ranges(spans.start, spans.count)
    doc_indices = find_item_indices(walks.words.offsets, positions)
    nodes = window_hashes(walks.symbols, width)[positions]
    before = walks.word_at(positions - 1, doc_indices)
    after = walks.word_at(positions + width, doc_indices)
    contexts = before.astype(np.uint64) << 32 | after

    order = np.lexsort((contexts, nodes))
    run_starts, counts = find_runs(nodes[order], contexts[order])
    unique_indices = order[run_starts]
    node_starts, context_counts = find_runs(nodes[unique_indices])
    partition_keys = mix64(nodes[unique_indices] ^ contexts[unique_indices])
    partition_keys[node_starts] = nodes[unique_indices[node_starts]]
    return {
        "address": partition_keys % np.uint64(buckets),
        "node": nodes[unique_indices],
        "before": before[unique_indices],
        "after": after[unique_indices],
        "rank": block.ranks[doc_indices[unique_indices]],
        "position": positions[unique_indices],
        "count": np.minimum(counts, 2),
        "forks": np.repeat(context_counts > 1, context_counts),
    }


def _edges_at_junctions(side: str, parcels: pa.Table) -> pa.Table:
    """Return the outgoing (side ``after``) or incoming (side ``before``) edges of junctions."""
    crossings = _CROSSING_CODEC.unpack(parcels)
    order = np.argsort(crossings.node)
    starts, sizes = find_runs(crossings.node[order])
    junction_flags = crossings.forks[order]
    for words in (crossings.before[order], crossings.after[order]):
        junction_flags |= (words == _NO_WORD) | (
            words != np.repeat(words[starts], sizes)
        )
    junction_indices = order[
        np.repeat(np.logical_or.reduceat(junction_flags, starts), sizes)
    ]
    words = getattr(crossings, side)
    edges = junction_indices[words[junction_indices] != _NO_WORD]
    return pa.table(
        {
            "node": crossings.node[edges].view(np.int64),
            "word": words[edges].astype(np.int64),
            "rank": crossings.rank[edges],
            "block": crossings.sender[edges],
            "position": crossings.position[edges].astype(np.int64),
            "count": crossings.count[edges].astype(np.int64),
        }
    )


def _hash_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    digests = (sha256(phrase).digest() for phrase in words.phrases(starts, ends))
    return pa.array(digests, pa.binary(), size=len(starts))


def _read_sources(block: Block, paths: pa.Table) -> pa.Table:
    starts = paths["position"].to_numpy()
    digests = _hash_spans(
        Words.of(block.texts), starts, starts + paths["length"].to_numpy()
    )
    return paths.drop_columns("address").append_column("digest", digests)


def _find_verified_duplicates(
    walks: _Walks, width: int, block: int, paths: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans that match a path's first edge and digest, excluding the source occurrence."""
    nodes, words, source_blocks, source_starts, lengths = (
        paths[name].to_numpy() for name in (*_EDGE_KEYS, "block", "position", "length")
    )
    first_edges = combine_hashes(nodes.view(np.uint64), words.view(np.uint64))
    edges = combine_hashes(
        window_hashes(walks.symbols, width)[:-1], walks.symbols[width:]
    )
    matches = pc.index_in(edges, pa.array(first_edges)).fill_null(-1).to_numpy()
    starts = np.flatnonzero(matches >= 0)
    path_ids = matches[starts]
    offsets = walks.words.offsets
    ends = starts + lengths[path_ids]
    is_source = (source_blocks[path_ids] == block) & (source_starts[path_ids] == starts)
    is_candidate = ~is_source & (
        ends <= offsets[find_item_indices(offsets, starts) + 1]
    )
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    path_ids = path_ids[is_candidate]
    same_digest = pc.equal(
        _hash_spans(walks.words, starts, ends), paths["digest"].take(path_ids)
    )
    verified = np.asarray(same_digest, bool)
    return starts[verified], ends[verified]


def _remove_duplicate_spans(width: int, block: Block, paths: pa.Table) -> pa.Table:
    walks, texts = _Walks.of(block), block.texts
    offsets = walks.words.offsets
    starts, ends = merge_spans(
        *_find_verified_duplicates(walks, width, block.number, paths), offsets
    )
    word_starts = np.append(texts.word_starts(), len(texts.data))
    text_ends = texts.offsets[find_item_indices(offsets, starts) + 1]
    deduped_texts = texts.without(
        word_starts[starts], np.minimum(word_starts[ends], text_ends)
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": np.diff(offsets),
            "text": deduped_texts.to_arrow().cast(pa.binary()).view(pa.string()),
            "removed": spans_by_text(starts, ends, offsets),
        }
    )
