"""Convert raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve their
input columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.mixing import assign_cyclic_weights, mix_sources
from tillstar.llm.packing import assign_pieces_to_sequences, tokenize_and_split
from tillstar.llm.pii.detection import fit_span_model, redact_personal_data
from tillstar.llm.pii.examples import generate_synthetic_examples
from tillstar.llm.quality import filter_documents_by_quality
from tillstar.llm.queries import quality_model, read_corpus_table
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.scratch import spool
from tillstar.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3 under a model trained on the labelled data in ``sf_dir``.

    Scores depend only on the text, with null treated as empty, so duplicate rows are either all
    kept or all dropped.
    """
    return filter_documents_by_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash near-duplicate group (Hamming distance <= 3).

    Texts with no words form a single group, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _refresh_n_chars(
        redact_personal_data(docs, fit_span_model(generate_synthetic_examples(docs)))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, with cyclic source weights 1, 2, 3 and up to 3 epochs.

    A document gets one row each time it is sampled. Null is treated as its own source, and texts
    with no words are dropped.
    """
    return _refresh_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs), share=1.0, max_epochs=3)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its token ``ids`` into sequences of 2,048 tokens.

    Every copy of a repeated document is packed. Null text yields only the end-of-document token.
    """
    pieces = tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    packed_df = assign_pieces_to_sequences(pieces)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
