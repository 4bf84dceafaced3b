"""Detect and redact personally identifiable information (PII) in a corpus.

Regex patterns detect email and IP addresses, card numbers and international phone numbers. A
semi-Markov CRF adds entities that depend on context or vary in format: secrets, IBANs, social
security numbers, names that follow a cue word, street addresses, obfuscated email addresses and
local phone numbers.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import lengths_to_offsets
from tillstar.llm.pii.patterns import KINDS, Span, find_pattern_spans
from tillstar.llm.pii.segments import TRIGGER_PATTERN, build_lattices
from tillstar.llm.pii.semi_crf import NON_ENTITY, Lattice, SegmentModel
from tillstar.llm.samples import sample_bottom_k
from tillstar.llm.texts import (
    Strings,
    select_id_and_text,
    ensure_min_partitions,
    coalesce_empty,
    apply_text_udf,
)

# The log-odds margin over non-entity text that a segment needs for the model to tag it.
SPAN_PENALTY = 1.0

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
_LATTICE_COLUMNS = ("starts", "ends", "features", "kinds")


def fit_span_model(examples: DataFrame, max_examples: int = 5_000) -> SegmentModel:
    """Train on at most ``max_examples`` short rows of ``text`` and ``spans``, sampled by hash.

    Each span has a ``kind`` from ``KINDS``, a ``start`` and an ``end``. Spans that match no
    candidate segment are treated as non-entity text. With no examples, the model predicts no spans.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := list(
                _build_labelled_lattices(
                    batch["text"].to_pylist(), batch["spans"].to_pylist()
                )
            ):
                yield pa.RecordBatch.from_pylist(rows)

    sample_df = examples.select(coalesce_empty(F.col("text")).alias("text"), "spans")
    sample_df = sample_bottom_k(sample_df, F.xxhash64("text"), max_examples)
    schema = ", ".join(f"{name} array<bigint>" for name in _LATTICE_COLUMNS)
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    features = (
        sample_df.repartition(num_partitions)
        .mapInArrow(extract_features, schema)
        .toArrow()
    )
    rows = zip(*(column.to_numpy() for column in features.columns))
    # Sort to fix the summation order, so the fitted weights are the same on any cluster.
    rows = sorted(rows, key=lambda row: [values.tobytes() for values in row])
    lattices = [
        Lattice(starts, ends, hashes.reshape(len(starts), -1))
        for starts, ends, hashes, _ in rows
    ]
    return SegmentModel.fit(lattices, [labels for *_, labels in rows], len(KINDS))


def find_personal_data(
    docs: DataFrame, model: SegmentModel, caution: float = SPAN_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern``
    flag. Spans are sorted by start, then in ``KINDS`` order. Pattern matches are always kept and
    may overlap. Null and empty texts have no spans. IDs are passed through unchanged, and empty
    input returns no rows.
    """
    spans = apply_text_udf(
        partial(_build_span_array, model, caution), _SPANS_TYPE, F.col("text")
    )
    return ensure_min_partitions(select_id_and_text(docs)).select(
        "doc_id", spans.alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, model: SegmentModel, caution: float = SPAN_PENALTY
) -> DataFrame:
    """Replace :func:`find_personal_data` spans in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows are preserved. Other
    columns, null texts and texts with no detected PII are unchanged.
    """
    redacted = apply_text_udf(
        partial(_redact_or_null, model, caution), "string", F.col("text")
    )
    return ensure_min_partitions(docs).withColumn("text", F.coalesce(redacted, "text"))


def _join_texts(texts: list[str]) -> tuple[str, list[int]]:
    """Return the texts joined by newlines for batch feature extraction, and their start offsets."""
    return (
        "\n".join(texts),
        lengths_to_offsets([len(text) + 1 for text in texts]).tolist(),
    )


def _build_labelled_lattices(
    texts: list[str], annotations: list[list[dict] | None]
) -> Iterator[dict]:
    joined, offsets = _join_texts(texts)
    candidates = Lattice.joining(build_lattices(joined))
    boundaries = np.searchsorted(candidates.starts, offsets)
    for offset, spans, low, high in zip(
        offsets, annotations, boundaries, boundaries[1:]
    ):
        lattice = candidates[low:high]
        starts, ends = lattice.starts - offset, lattice.ends - offset
        gold_labels = {
            (span["start"], span["end"]): KINDS.index(span["kind"])
            for span in spans or ()
        }
        if labels := [
            gold_labels.get(segment, NON_ENTITY) for segment in zip(starts, ends)
        ]:
            yield dict(
                zip(_LATTICE_COLUMNS, (starts, ends, lattice.features.ravel(), labels))
            )


def _detect_spans(
    model: SegmentModel, caution: float, batch: Strings
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield (row index, text, spans) for each text that matches ``TRIGGER_PATTERN``."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(batch.to_arrow(), TRIGGER_PATTERN)
    )
    texts = [text.decode(errors="replace") for text in batch.take(row_indices)]
    joined, offsets = _join_texts(texts)
    model_spans = [[] for _ in texts]
    for label, start, end in model.tag(build_lattices(joined), caution):
        i = bisect_right(offsets, start) - 1
        model_spans[i].append(Span(KINDS[label], start - offsets[i], end - offsets[i]))
    for row_idx, text, spans in zip(row_indices, texts, model_spans):
        yield row_idx, text, _combine_spans(find_pattern_spans(text), spans)


def _combine_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus the model spans not contained in any pattern span."""
    pattern_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    uncovered = [
        span
        for span in model_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    combined = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in uncovered
    ]
    return sorted(combined, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _build_span_array(model: SegmentModel, caution: float, texts: Strings) -> pa.Array:
    spans_by_row = [[]] * len(texts)
    for row_idx, _, spans in _detect_spans(model, caution, texts):
        spans_by_row[row_idx] = spans
    return pa.array(spans_by_row, pa.list_(_SPAN_ARROW_TYPE))


def _redact_or_null(model: SegmentModel, caution: float, texts: Strings) -> pa.Array:
    redacted = [None] * len(texts)
    for row_idx, text, spans in _detect_spans(model, caution, texts):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        if parts:
            redacted[row_idx] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())
