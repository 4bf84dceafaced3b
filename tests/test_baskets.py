import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillstar.operators.baskets import Baskets, BasketLimits
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.tiles import count_cooccurrences

TIGHT_LIMITS = BasketLimits(narrow_size=4, tile_size=5, baskets_per_set=3)


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(5)
    common = [f"c{n}" for n in range(8)] + [""]
    rare = [f"r{n}" for n in range(7)]
    small_baskets = [rng.sample(common, rng.randint(1, 4)) for _ in range(40)]
    return small_baskets + [rng.sample(common + rare, 9) for _ in range(9)]


@pytest.fixture(
    scope="module",
    params=[BasketLimits(), TIGHT_LIMITS],
    ids=["within limits", "beyond"],
)
def baskets(spark, contents, request):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    df = spark.createDataFrame(rows * 2, "basket int, product string")
    return Baskets(df, ["basket"], "product", request.param)


def test_top_cooccurring_items_match_brute_force(baskets, contents):
    pair_counts = Counter(pair for items in contents for pair in permutations(items, 2))
    expected = Counter()
    for item in {item for item, _ in pair_counts}:
        ranked = sorted(
            (-n, right)
            for (left, right), n in pair_counts.items()
            if left == item and n >= 3
        )
        expected.update(
            (item, right, -n, rank) for rank, (n, right) in enumerate(ranked[:2], 1)
        )
    assert baskets.count == len(contents)
    assert collect_rows(baskets.top_partners(2, min_shared=3)) == expected


def test_frequent_itemsets_match_brute_force(baskets, contents):
    support_counts = Counter(
        itemset
        for items in contents
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= 3
    )
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert sorted(map(tuple, find_frequent_itemsets(baskets, 3).collect())) == expected


def test_large_baskets_are_not_exploded_into_pairs(spark):
    """Exploding the two large baskets would produce ten billion pairs in total."""
    large_df = spark.range(100_000).select(
        F.explode(F.lit([1, 2])).alias("basket"), "id"
    )
    df = large_df.union(spark.createDataFrame([(3, 10), (3, 20)], large_df.schema))
    top_pairs_df = Baskets(df, ["basket"], "id").top_partners(5, min_shared=3)
    assert collect_rows(top_pairs_df) == Counter([(10, 20, 3, 1), (20, 10, 3, 1)])


@pytest.mark.parametrize(("items", "density"), [(290, 0.5), (500, 0.3), (1400, 0.01)])
def test_split_and_whole_tile_counts_match_matrix_product(spark, items, density):
    incidence = np.random.default_rng(0).random((60, items)) < density
    df = spark.createDataFrame(
        np.argwhere(incidence).tolist(), "basket int, number long"
    )
    counts = incidence.T.astype(int) @ incidence
    np.fill_diagonal(counts, 0)
    min_count = max(2, int(np.quantile(counts, 0.97)))
    expected = Counter(
        (*cell, counts[*cell]) for cell in np.argwhere(counts >= min_count).tolist()
    )
    assert collect_rows(count_cooccurrences(df, 300, min_count, best=None)) == expected


@pytest.mark.parametrize("size", [4, 100], ids=["by product", "by pairs"])
def test_counts_exceeding_initial_tile_dtype_do_not_overflow(spark, size):
    df = spark.range(300_000).select("id", F.explode(F.lit([1, 2])).alias("number"))
    counts_df = count_cooccurrences(df, size, min_shared=70_000, best=1)
    assert collect_rows(counts_df) == Counter([(1, 2, 300_000), (2, 1, 300_000)])
