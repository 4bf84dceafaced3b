"""Order value distributions: histograms, box plots and percentiles."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstar.functions.measures import money_sum, coalesce_zero, safe_divide
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import compute_exact_quantiles, add_running_totals
from tillstar.operators.rows import filter_not_null
from tillstar.schemas import AMOUNT, MONEY
from tillstar.scratch import checkpoint, checkpoint_with_metrics
from tillstar.sources.datasets import read_dataset, read_sales

_QUARTILES = {"lower_quartile": 25, "median_value": 50, "upper_quartile": 75}
_IQR_MULTIPLIER = Decimal("1.5")

# The relative rank error of an estimate is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Spark's quantile sketch stores doubles, which preserve cent precision only below this amount.
_LARGEST_EXACT_AMOUNT = 10**13


def compute_histogram(sales: DataFrame, bin_width: Decimal | int = 50) -> DataFrame:
    """Count order values in bins of ``bin_width``, with the cumulative share of sales."""
    if bin_width <= 0:
        raise ValueError("the bin width must be positive")
    value = F.col("total_price")
    bin_start = (value - F.pmod(value, F.lit(bin_width).cast(MONEY))).cast(MONEY)
    bins = (
        filter_not_null(sales, "total_price")
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count("*").alias("sale_count"), money_sum().alias("revenue"))
    )
    return add_running_totals(
        bins, ["bin_start"], {"seen": F.col("sale_count")}
    ).select(
        *bins.columns, safe_divide("seen", "seen_overall").alias("cumulative_share")
    )


def compute_box_plot(sales: DataFrame, dimension: str = "category") -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of order value per ``dimension``."""
    value = F.col("total_price")
    frequencies = checkpoint(
        filter_not_null(sales, "total_price").groupBy(dimension, value).count()
    )
    quartiles = compute_exact_quantiles(
        frequencies, [dimension], "total_price", _QUARTILES
    )
    quartiles = checkpoint(quartiles.withColumnRenamed("count", "sale_count"))
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    outlier_margin = (q3 - q1) * _IQR_MULTIPLIER
    is_inlier = value.between(q1 - outlier_margin, q3 + outlier_margin)
    return (
        lookup_join(frequencies, quartiles, dimension, null_safe=True)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("low_whisker"),
            F.max(F.when(is_inlier, value)).alias("high_whisker"),
            coalesce_zero(F.sum(F.when(~is_inlier, F.col("count")))).alias(
                "outlier_count"
            ),
        )
        .withColumns({name: F.col(name).cast("double") for name in _QUARTILES})
    )


def estimate_percentiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per city and year. Each estimate is an observed value.

    A single pass builds small, mergeable quantile sketches. Groups whose estimates are too large
    to preserve cent precision fall back to exact nearest-rank percentiles.
    """
    group_keys = ["city", "order_year"]
    order_values = filter_not_null(sales, "total_price", "order_date").select(
        "city", F.year("order_date").alias("order_year"), "total_price"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    approx_percentiles = F.percentile_approx(
        F.col("total_price").cast("double"), fractions, _RANK_ACCURACY
    )
    exceeds_precision = F.exists(
        "estimates", lambda estimate: F.abs(estimate) >= _LARGEST_EXACT_AMOUNT
    )
    group_estimates, metrics = checkpoint_with_metrics(
        order_values.groupBy(*group_keys).agg(
            F.count("*").alias("sale_count"), approx_percentiles.alias("estimates")
        ),
        too_large=F.count_if(exceeds_precision),
    )
    amounts = F.col("estimates").cast(ArrayType(AMOUNT))
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), amounts.alias("value_estimate")
    )
    estimates = group_estimates.filter(~exceeds_precision).select(
        *group_keys, "sale_count", F.inline(pairs)
    )
    if metrics["too_large"]:
        fallback_groups = group_estimates.filter(exceeds_precision).select(*group_keys)
        fallback_values = lookup_join(
            order_values, fallback_groups, group_keys, "semi", null_safe=True
        )
        estimates = estimates.unionByName(
            _compute_nearest_rank_percentiles(fallback_values, group_keys, percentiles)
        )
    return estimates.select(*group_keys, "pct", "sale_count", "value_estimate")


def _compute_nearest_rank_percentiles(
    order_values: DataFrame, group_keys: list[str], percentiles: tuple[int, ...]
) -> DataFrame:
    frequencies = order_values.groupBy(*group_keys, "total_price").count()
    return (
        add_running_totals(
            frequencies, ["total_price"], {"seen": F.col("count")}, group_keys
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("seen") * 100 >= F.col("seen_overall") * F.col("pct"))
        .groupBy(*group_keys, "pct")
        .agg(
            F.max("seen_overall").alias("sale_count"),
            F.min("total_price").alias("value_estimate"),
        )
    )


def order_value_histogram(
    spark: SparkSession, data_dir: str, bin_width: Decimal | int = 50
) -> DataFrame:
    """Report the histogram and the cumulative distribution of order values."""
    return compute_histogram(read_dataset(spark, data_dir, "stored_facts"), bin_width)


def order_value_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the box plot of order values for each category."""
    return compute_box_plot(read_sales(spark, data_dir, "category"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for every city and year."""
    return estimate_percentiles(read_dataset(spark, data_dir, "stored_facts"))
