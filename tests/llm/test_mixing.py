import random
from collections import Counter

import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import get_query_plan, collect_rows, count_shuffles_with_column
from tillstar.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "Books", "é", "code", None, "tiny"], [60, 10, 10, 6, 4, 1], k=400
    )
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (400, None, "web"),
        (401, " \n", "hollow"),
        (None, "no id", "web"),
        (402, "x\ty " * 5000, "web"),
    ]
    return [*rows, *rows[:3], *edge_case_rows]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(rows: list[tuple], share: float = 1.0) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += count_words(text)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = share * word_counts.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * word_counts[source]
            for source in uncapped_weights
            if targets[source] > 3 * word_counts[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@pytest.mark.parametrize("share", [1.0, 5.0])
def test_every_source_meets_target_word_count(spark, as_if_large, rows, share):
    docs = documents(spark, rows)
    targets = compute_expected_targets(rows, share)
    result = plan_mix(docs, assign_cyclic_weights(docs), share)
    plan = result.collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        epochs = {row.taken // row.size for row in source_rows if row.size}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
        assert max(epochs, default=0) - min(epochs, default=0) <= 1
    assert not any(
        operator in get_query_plan(result) for operator in ("Python", "Pandas", "Arrow")
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, rows):
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs)
    baseline, repartitioned, reseeded = (
        collect_rows(plan_mix(df, weights, seed=seed).select("doc_id", "taken"))
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_mixed_documents_match_planned_word_counts(spark, rows):
    docs = documents(spark, rows)
    result = mix_sources(docs, assign_cyclic_weights(docs))
    assert count_shuffles_with_column(result, "row") == 1
    mixed = result.collect()
    texts_by_id = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    assert result.columns == docs.columns
    for row in mixed:
        assert texts_by_id[row.doc_id].startswith(row.text) and row.taken == "extra"
        word_counts[row.source] += count_words(row.text)
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in compute_expected_targets(rows).items()
    )


def test_sources_with_missing_or_zero_weight_are_excluded(spark):
    docs = documents(
        spark, [(1, "a b c", "kept"), (2, "d e", "unlisted"), (3, "f g", "zero")]
    )
    weights = spark.createDataFrame(
        [("kept", 2.0), ("zero", 0.0), ("absent", 9.0)], ["source", "weight"]
    )
    assert sorted(row.text for row in mix_sources(docs, weights).collect()) == [
        "a",
        "a b c",
        "a b c",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).select(
        "size", "source_size", "target", "taken"
    )
    assert plan.collect() == [(0, 0, 0.0, 0)] * len(rows)
