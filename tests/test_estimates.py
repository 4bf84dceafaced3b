"""Tests that compare sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, run_sql, sample_dir
from tillstar.operators.sampling import stratified_sample
from tillstar.plans.dashboard.distributions import approx_order_value_quantiles
from tillstar.plans.dashboard.summaries import (
    approx_distinct_users,
    stratified_sales_sample,
)
from tillstar.plans.quality.profiling import approx_heavy_products, find_heavy_hitters
from tillstar.statements import load_statement


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_distinct_user_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        f"""SELECT grain, date_trunc(nullif(grain, 'all'), order_date)::DATE, category,
                   count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain
                  FROM ({load_statement("stored_sales")}))
            WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row[:4]: row[4] for row in approx_distinct_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_percentile_estimates_are_input_values_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        """SELECT city, year(order_date), list(total_price ORDER BY total_price) FROM stored_facts
           WHERE total_price IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    sorted_values = {(city, year): values for city, year, values in groups}
    estimates = approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len({row[:3] for row in estimates}) == 3 * len(groups)
    for city, year, pct, count, value in estimates:
        values = sorted_values[city, year]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + 0.005 * count
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_finds_all_heavy_hitter_products(spark, data_dir):
    _, exact = run_sql(
        "SELECT product_id, count(product_id) FROM raw_sales GROUP BY 1", data_dir
    )
    counts = dict(exact)
    total = sum(counts.values())
    estimates = approx_heavy_products(spark, data_dir).collect()
    heavy_hitters = {
        product for product, count in counts.items() if count >= total / 200
    }
    assert {row.product_id for row in estimates} >= heavy_hitters
    for product, estimate, row_count in estimates:
        assert row_count == total and counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= math.ceil(total / 1000)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    position = F.col("id") % 1000
    value = F.when(position < 5, -1).when(position < 8, -2).otherwise(F.col("id"))
    df = spark.range(300_000, numPartitions=3).select(value.alias("v"))
    (heavy_hitter,) = find_heavy_hitters(df, "v").collect()
    assert heavy_hitter.v == -1 and abs(heavy_hitter.count_estimate - 1500) <= 300


def test_stratified_sample_has_expected_size_and_is_subset_of_input(spark, data_dir):
    _, sales = run_sql(load_statement("refresh_analytics_view"), data_dir)
    sizes = Counter(row[7] for row in sales)
    expected_sizes = {
        category: min(n, max(100, math.ceil(n / 50))) for category, n in sizes.items()
    }
    sample = stratified_sales_sample(spark, data_dir).collect()
    assert Counter(row.category for row in sample) == expected_sizes
    assert Counter(row[:9] for row in sample) <= Counter(sales)
    for row in sample:
        assert row[9:] == (
            sizes[row.category],
            sizes[row.category] / expected_sizes[row.category],
        )


def test_duplicates_are_sampled_independently_and_deterministically(spark, as_if_large):
    def collect_sample(num_partitions, seed, **options):
        value = F.greatest(F.col("id"), F.lit(15_000)).alias("value")
        df = spark.range(45_000, numPartitions=num_partitions).select(
            "id", F.lit("s").alias("s"), value
        )
        sample_df = stratified_sample(
            df, "s", lambda n: F.lit(3000), seed, "id", **options
        )
        return collect_rows(sample_df.select("value"))

    sample = collect_sample(2, seed=1)
    assert sample == collect_sample(5, seed=1) != collect_sample(2, seed=2)
    assert sample == collect_sample(2, seed=1, deviations=0.05)
    assert sample.total() == 3000 and 900 < sample[(15_000,)] < 1100
    assert 900 < sum(value >= 30_000 for (value,) in sample) < 1100
