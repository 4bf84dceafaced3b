import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_rows
from tillstar.operators import ordered
from tillstar.operators.rows import repeat_rows
from tillstar.plans.quality.profiling import find_sequence_gaps

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame whose largest group spans several range partitions and blocks."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "", None]
    data = [
        (rng.choice(groups), n, rng.randint(-5, 9))
        for n in rng.sample(range(9000), 5000)
    ]
    return spark.createDataFrame(data, "g string, n long, weight long")


def test_running_totals_match_window_sum(rows):
    window = Window.partitionBy("g")
    expected = rows.select(
        "*",
        F.sum("weight").over(window.orderBy(F.desc("n"))),
        F.sum("weight").over(window),
    )
    totals = ordered.add_running_totals(
        rows, [F.desc("n")], {"sum": F.col("weight")}, ["g"]
    )
    assert collect_rows(totals) == collect_rows(expected)


def test_row_numbers_are_consecutive_in_sort_order(rows):
    result, row_count = ordered.add_row_numbers(rows, ["n"], "number")
    assert row_count == 5000
    assert [row.number for row in result.orderBy("n").collect()] == list(range(1, 5001))


def test_previous_row_matches_window_lag(rows):
    expected = rows.select(
        "g", "n", F.lag("n").over(Window.partitionBy("g").orderBy("n"))
    )
    result = ordered.add_previous_row(rows, ["n"], ["g"]).select("g", "n", "previous.n")
    assert collect_rows(result) == collect_rows(expected)


def test_exact_quantiles_match_numpy(rows):
    subset_df = rows.filter("n < 60")
    weights_by_group = defaultdict(list)
    for row in subset_df.collect():
        weights_by_group[row.g].append(row.weight)
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 99, 100)}
    result = ordered.compute_exact_quantiles(
        subset_df.groupBy("g", "weight").count(), ["g"], "weight", percentiles
    )
    assert result.count() == len(weights_by_group)
    for group, count, *quantiles in result.collect():
        assert count == len(weights_by_group[group])
        expected = np.percentile(weights_by_group[group], list(percentiles.values()))
        assert list(map(float, quantiles)) == pytest.approx(expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_query_plan(ordered.top_n_per_group(rows, ["g"], ["n"], 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_repeat_rows_splits_large_repeat_counts_across_partitions(spark):
    df = spark.createDataFrame(
        [("few", 2), ("many", 85_001)], "name string, times long"
    )
    copies = repeat_rows(df, F.col("times"), "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary = copies.groupBy("name").agg(
        F.count("*"),
        F.count_distinct("copy"),
        F.max("copy"),
        F.count_distinct("task") > 1,
    )
    assert collect_rows(summary) == Counter(
        [("few", 2, 2, 2, False), ("many", *[85_001] * 3, True)]
    )


def test_finds_gaps_at_bitmap_word_boundaries_and_max_long(spark):
    numbers = [*range(64), *range(65, 200), 255, 256, 2**63 - 1, 2**63 - 1, None]
    ids = spark.createDataFrame([(number,) for number in numbers], "id long")
    expected = [(64, 64, 1), (200, 254, 55), (257, 2**63 - 2, 2**63 - 258)]
    assert collect_rows(find_sequence_gaps(ids, "id")) == Counter(expected)
