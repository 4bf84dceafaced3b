"""Queries that run the operators on corpus tables and summarize the results as counts and digests.

The data directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` and
``embeddings.parquet``. Digests allow two runs to be compared without storing their texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.embedding_dedup import embedding_groups
from tillstar.llm.mixing import assign_cyclic_weights, plan_mix
from tillstar.llm.packing import assign_pieces_to_sequences, tokenize_and_split
from tillstar.llm.pii.detection import find_personal_data, fit_span_model
from tillstar.llm.pii.examples import generate_synthetic_examples
from tillstar.llm.pii.patterns import PATTERN_KINDS
from tillstar.llm.quality import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillstar.llm.simhash import simhash_groups
from tillstar.llm.substring_dedup import remove_repeated_passages
from tillstar.llm.suffix_dedup import remove_repeated_bytes
from tillstar.llm.texts import WHITESPACE_CHARS
from tillstar.llm.token_counts import count_tokens, read_vocabulary
from tillstar.llm.unigram import UnigramModel

_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and component at a Hamming distance of up to 3."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 20-word passages seen earlier in the corpus."""
    single_spaced = F.trim(
        F.regexp_replace("text", f"[{WHITESPACE_CHARS}]{{2,}}|[\\x09-\\x0D]", " ")
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=20
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs), share=1.0, max_epochs=3)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group and its keep flag."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    return score_quality(
        read_corpus_table(spark, data_dir), quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all its PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    docs = read_corpus_table(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and its best tokenization's length and probability."""
    return count_tokens(
        read_corpus_table(spark, data_dir), UnigramModel(*read_vocabulary())
    )


def _is_held_out() -> Column:
    """Flag rows held out from training, including those with a null id, which have no label."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span.end - span.start
    )
