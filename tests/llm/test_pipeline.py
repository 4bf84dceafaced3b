from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CLASHING_NAMES
from tests.support import sample_dir
from tillstar.llm.queries import read_corpus_table
from tillstar.scratch import spool


def run_all_stages(spark, docs) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = spool(stage(spark, docs, sample_dir("sf0.01")))
        assert stage is corpus_pipeline.pack or docs.columns == input_columns
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def corpus(spark):
    return read_corpus_table(spark, sample_dir("sf0.01"))


def test_each_stage_processes_previous_stage_output(spark, corpus):
    high_quality_df = corpus.join(
        read_corpus_table(spark, sample_dir("sf0.01"), "labels").filter("quality = 1"),
        "doc_id",
    )
    clean_df = high_quality_df.filter(
        ~F.col("text").rlike("[0-9@]") & (F.length("text") > 2000)
    )
    text = clean_df.orderBy("doc_id").first().text
    # The email address is synthetic, and the low-quality text is deliberately corrupted.
    pii_text = " ".join(reversed(text.split(" "))) + " kalo@example.org"
    low_quality_text = text.replace(" ", "$$$ ")
    injected_docs = [
        (5001, text),
        (5002, low_quality_text),
        (5003, pii_text),
        (5003, pii_text),
        (5004, None),
        (None, ""),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_docs
    ]
    docs = corpus.union(spark.createDataFrame(rows, corpus.schema))
    docs = docs.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))

    filtered, deduplicated, redacted, mixed, packed = run_all_stages(spark, docs)
    id_counts = [
        Counter(row.doc_id for row in rows)
        for rows in (filtered, deduplicated, redacted, mixed)
    ]
    assert [id_counts[0][doc_id] for doc_id in (5001, 5002, 5003)] == [1, 0, 2]
    assert [id_counts[1][doc_id] for doc_id in (5001, 5003)] == [0, 1] and id_counts[
        1
    ] < id_counts[0]
    assert (
        id_counts[2] == id_counts[1]
        and set(id_counts[3]) <= set(id_counts[2])
        and id_counts[3][5003] == 3
    )
    for row in [*redacted, *mixed]:
        assert not row.text or (row.n_chars == len(row.text) and "@" not in row.text)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == id_counts[3]
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and len(row.ids) == 4 * row.length
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_empty_input_returns_no_rows_at_every_stage(spark, corpus):
    assert run_all_stages(spark, corpus.limit(0)) == [[]] * 5
