import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text, generate_rows_with_duplicates
from tillstar.llm.bwt import END, compute_lcp_array, suffix_array
from tillstar.llm.suffix_dedup import remove_repeated_bytes


def brute_force(rows: list[tuple], width: int) -> Counter:
    ranked = [
        (float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - width + 1):
            first_seen_rank.setdefault(data[start : start + width], rank)
    results = Counter()
    for rank, doc_id, data in ranked:
        drop_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank[data[start : start + width]] < rank:
                drop_mask[start : start + width] = b"\1" * width
        spans = [
            list(span)
            for drop, span in groupby(range(len(data)), drop_mask.__getitem__)
            if drop
        ]
        retained = bytes(byte for byte, drop in zip(data, drop_mask) if not drop)
        results[
            doc_id,
            len(data),
            retained,
            tuple((span[0], span[-1] + 1) for span in spans),
        ] += 1
    return results


def run_suffix_dedup(spark, rows, *args, **options) -> Counter:
    result = remove_repeated_bytes(documents(spark, rows), *args, **options).collect()
    return Counter(
        (*row[:2], bytes(row.kept), tuple(map(tuple, row.removed))) for row in result
    )


@pytest.mark.parametrize(
    "width, options",
    [(50, {}), (50, {"block_bytes": 20_000, "crowd": 3}), (7, {"crowd": 40})],
)
def test_dedup_matches_brute_force(spark, width, options):
    rows = generate_rows_with_duplicates()
    assert run_suffix_dedup(spark, rows, width, **options) == brute_force(rows, width)


def test_matches_do_not_cross_documents(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "_abcd_efgh")]
    assert run_suffix_dedup(spark, rows, 4) == Counter(
        [
            (1, 4, b"abcd", ()),
            (2, 4, b"efgh", ()),
            (3, 4, b"cdef", ()),
            (4, 10, b"__", ((1, 5), (6, 10))),
        ]
    )


def test_handles_duplicate_and_null_ids(spark):
    first, second = (generate_text(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (None, second),
        (None, second),
        (None, None),
    ]
    assert run_suffix_dedup(spark, rows) == brute_force(rows, 50)


def test_relayed_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillstar.llm.parcels.MOST_DIRECT_ADDRESSES", 2)
    rows = generate_rows_with_duplicates(seed=1)
    assert run_suffix_dedup(spark, rows, block_bytes=25_000) == brute_force(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_text(spark, rows):
    assert run_suffix_dedup(spark, rows) == brute_force(rows, 50)


def test_text_is_shuffled_once(spark):
    result_df = remove_repeated_bytes(documents(spark, [(1, "x" * 60), (2, "x" * 60)]))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_capped_lcp_array_match_brute_force(seed):
    rng = random.Random(seed)
    text = [*rng.choices([END, 2, 3, 257], [1, 12, 4, 1], k=rng.randrange(200)), END]
    max_lcp = rng.randrange(1, 12)
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start : text.index(END, start)] for start in suffix_order]
    expected = [
        0,
        *(min(len(commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)),
    ]

    symbols = np.array(text, np.uint16)
    assert suffix_array(symbols).tolist() == suffix_order
    assert (
        compute_lcp_array(symbols[np.array(suffix_order) - 1], max_lcp).tolist()
        == expected
    )
