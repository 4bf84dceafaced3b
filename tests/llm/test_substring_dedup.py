import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import pytest

from tests.llm.corpora import documents, generate_text, generate_rows_with_duplicates
from tillstar.llm import substring_dedup
from tillstar.llm.substring_dedup import remove_repeated_passages


def brute_force(rows: list[tuple], width: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words = tuple((text or "").encode().split())
        drop_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if words[start : start + width] in seen:
                drop_mask[start : start + width] = [True] * width
            seen.add(words[start : start + width])
        spans = [
            list(span)
            for drop, span in groupby(range(len(words)), drop_mask.__getitem__)
            if drop
        ]
        retained = tuple(word for word, drop in zip(words, drop_mask) if not drop)
        results[
            doc_id,
            len(words),
            retained,
            tuple((span[0], span[-1] + 1) for span in spans),
        ] += 1
    return results


def run_substring_dedup(spark, rows, *args, **options) -> Counter:
    result = remove_repeated_passages(
        documents(spark, rows), *args, **options
    ).collect()
    return Counter(
        (*row[:2], tuple(row.text.encode().split()), tuple(map(tuple, row.removed)))
        for row in result
    )


@pytest.mark.parametrize(
    "width, block_bytes", [(20, 1 << 20), (20, 30_000), (3, 100_000)]
)
def test_dedup_matches_brute_force(spark, as_if_large, width, block_bytes):
    rows = generate_rows_with_duplicates()
    assert run_substring_dedup(
        spark, rows, width, block_bytes=block_bytes
    ) == brute_force(rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b\tc d\n"), (2, "x\n\na  b c\ny  z"), (3, "b c d")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [" a b\tc d\n", "x\n\ny  z", ""]


def test_keeps_one_copy_of_duplicate_text_and_orders_null_ids_last(spark):
    first, second = (generate_text(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (None, second),
        (None, second),
        (None, None),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 20)


def test_relayed_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillstar.llm.parcels.MOST_DIRECT_ADDRESSES", 2)
    rows = generate_rows_with_duplicates(seed=1)
    assert run_substring_dedup(spark, rows, block_bytes=25_000) == brute_force(rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_handles_empty_input_and_blank_text(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force(rows, 20)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [(1, "a bb ccc dddd"), (2, "w xx yyy zzzz"), (3, "a bb ccc dddd")]
    with patch.object(substring_dedup, "xxh32_intdigest", len):
        assert run_substring_dedup(spark, rows, 3) == brute_force(rows, 3)
