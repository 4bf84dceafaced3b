import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import sample_dir
from tillstar.llm.chain_crf import forward_backward
from tillstar.llm.quality import (
    fit_quality_model,
    filter_documents_by_quality,
    score_quality,
)
from tillstar.llm.queries import quality_scores, read_corpus_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def good_lines(rng: random.Random, count: int) -> list[str]:
    return [
        generate_text(rng, rng.randrange(5, 40)).capitalize() + "."
        for _ in range(count)
    ]


def bad_lines(rng: random.Random, count: int) -> list[str]:
    return [line.replace(" ", "### ") for line in good_lines(rng, count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        "\n".join((good_lines if doc_id % 4 else bad_lines)(rng, 6))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([1, 7, 2, 9])
    logits = 3 * rng.normal(size=chain_lengths.sum())
    transitions = 2 * rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in np.split(logits, chain_lengths.cumsum()[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        path_weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(path_weights @ paths / path_weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_weights[:, None] / path_weights.sum(),
        )
        log_partition += np.log(path_weights.sum())
    posterior = forward_backward(logits, transitions, chain_lengths)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transition_counts == pytest.approx(transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(1)
    lines = [*good_lines(rng, 4), *bad_lines(rng, 4), *good_lines(rng, 4)]
    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [prob > 0.5 for prob in row.lines] == [True] * 4 + [False] * 4 + [True] * 4
    assert row.score == pytest.approx(
        np.average(row.lines, weights=[len(line.encode()) + 1 for line in lines])
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = random.Random(2)
    good_text = "\n".join(good_lines(rng, 50))
    long_text = "\n".join([good_text, *bad_lines(rng, 20_000)])
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "\n\n"),
            (4, good_text),
            (4, good_text),
            (None, good_text),
            (5, long_text),
        ],
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert (
        scores[3:6] == pytest.approx([scores[3]] * 3)
        and scores[3] > 0.9
        and scores[6] < 0.1
    )
    filtered_df = filter_documents_by_quality(docs.filter("length(text) > 2"), model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [4, 4, None]
    assert score_quality(documents(spark, []), model).count() == 0


def test_model_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [(1, "Some text.")])
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(docs, model).first().score == pytest.approx(0.5)


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
