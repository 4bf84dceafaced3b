"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The CRF uses surface features of each line and its two neighbours, plus label transitions. A
document's score is the length-weighted mean probability that its lines are good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import lengths_to_offsets, find_runs
from tillstar.llm.chain_crf import fit_chain, forward_backward
from tillstar.llm.line_features import FEATURE_COUNT, Lines, build_context_features
from tillstar.llm.samples import sample_bottom_k
from tillstar.llm.texts import (
    Strings,
    select_id_and_text,
    ensure_min_partitions,
    apply_text_udf,
)
from tillstar.scratch import spool

THRESHOLD = 0.3
_L2_PENALTY = 3.0
_LINE_FEATURES_TYPE = "array<struct<length:bigint,features:array<float>>>"


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling parameters, one row of weights per feature group, and transition scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def judge(self, text: Column) -> Column:
        """Return a struct with the text's ``score`` and per-line probabilities in ``lines``."""
        return apply_text_udf(
            self._judge, "struct<score:double,lines:array<double>>", text
        )

    def _judge(self, texts: Strings) -> pa.Array:
        lines = Lines.of(texts)
        groups = build_context_features(
            (lines.features - self.mean) / self.spread, lines.lengths, lines.sizes
        )
        logits = self.bias + sum(
            group @ weights for group, weights in zip(groups, self.weights)
        )
        probs = np.clip(
            forward_backward(logits, self.transitions, lines.sizes).marginals, 0, 1
        )
        # Include the line terminator in each length so that empty text also gets a score.
        offsets = lengths_to_offsets(lines.sizes)
        lengths = lines.lengths + 1
        scores = np.add.reduceat(probs * lengths, offsets[:-1]) / (texts.lengths + 1)
        probs_by_text = pa.ListArray.from_arrays(offsets.astype(np.int32), probs)
        return pa.StructArray.from_arrays([scores, probs_by_text], ["score", "lines"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled by id hash, up to ``max_documents`` ids and ``max_lines`` lines. Each line
    inherits its document's label. Documents are concatenated in pairs to form training sequences,
    so that the CRF also sees good-to-bad and bad-to-good transitions.

    Null labels and null ids are ignored. Conflicting labels are resolved by majority vote, with
    ties going to 1. Without any labelled text, the model scores everything 0.5.
    """
    doc_labels = spool(
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = sample_bottom_k(doc_labels, F.xxhash64("doc_id"), max_documents)
    features = apply_text_udf(
        _extract_line_features, _LINE_FEATURES_TYPE, F.col("text")
    )
    sample = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "label",
            F.posexplode_outer(features),
        )
        .select("draw", "pos", "label", "col.*")
        .orderBy("draw", "pos")
        .limit(max_lines)
    )
    return _fit(sample.toArrow())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and per-line probabilities in ``lines`` for every row.

    Scores are in [0, 1] and depend only on the text, so identical texts get the same score. Null
    text is treated as one empty line. Ids pass through unchanged, and empty input returns no rows.
    """
    prediction = model.judge(F.col("text")).alias("judged")
    return (
        ensure_min_partitions(select_id_and_text(docs))
        .select("doc_id", prediction)
        .select("doc_id", "judged.*")
    )


def filter_documents_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.judge(F.col("text"))["score"] >= threshold)


def _extract_line_features(texts: Strings) -> pa.Array:
    lines = Lines.of(texts)
    row_offsets = np.arange(0, lines.features.size + 1, FEATURE_COUNT, np.int32)
    features = pa.ListArray.from_arrays(row_offsets, lines.features.ravel())
    line_structs = pa.StructArray.from_arrays(
        [lines.lengths, features], ["length", "features"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lines.sizes).astype(np.int32), line_structs
    )


def _fit(sample: pa.Table) -> QualityModel:
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    count = max(len(features), 1)
    mean = features.sum(axis=0, dtype=np.float64) / count
    std = np.sqrt(np.square(features - mean).sum(axis=0) / count)
    # Floor the scale so that features with low variance in training cannot dominate at inference.
    mean = mean.astype(np.float32)
    scale = np.maximum(std, 0.1).astype(np.float32)

    _, document_sizes = find_runs(sample["draw"].to_numpy())
    sizes = np.add.reduceat(document_sizes, np.arange(0, len(document_sizes), 2))
    groups = build_context_features(
        (features - mean) / scale, sample["length"].to_numpy(), sizes
    )
    inputs = np.column_stack([*groups, np.ones(len(features))])
    weights, transitions = fit_chain(
        inputs, sample["label"].to_numpy(), sizes, _L2_PENALTY
    )
    group_weights = weights[:-1].reshape(len(groups), -1)
    bias = weights[-1]
    return QualityModel(mean, scale, group_weights, bias, transitions)
