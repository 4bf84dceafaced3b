"""Buyer activity and retention metrics.

Sales are first reduced to one row per buyer and day or month, so each buyer's window partition is
bounded by the date range, regardless of how many orders they place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import date_literal, month_number, period_start
from tillstar.functions.measures import coalesce_zero, safe_divide
from tillstar.operators.calendars import fill_date_gaps
from tillstar.operators.rows import filter_dated_sales, filter_not_null
from tillstar.scratch import checkpoint_with_metrics
from tillstar.sources.datasets import read_dataset


def _get_active_months(sales: DataFrame) -> DataFrame:
    month = period_start(F.col("order_date"), "month").alias("order_month")
    return filter_dated_sales(sales, "user_id").select("user_id", month).distinct()


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for each first-purchase cohort."""
    months_since = month_number(F.col("order_month")) - month_number(
        F.col("cohort_month")
    )
    # Every member is active in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        _get_active_months(sales)
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", safe_divide("active_users", "cohort_size"))
    )


def compute_buyer_flows(sales: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    month = month_number(F.col("order_month"))
    months_away = F.col("months_away")
    previous_active_month = F.lag(month).over(
        Window.partitionBy("user_id").orderBy("order_month")
    )
    monthly_counts = fill_date_gaps(
        _get_active_months(sales)
        .withColumn("months_away", month - previous_active_month)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(months_away.isNull()).alias("new_users"),
            F.count_if(months_away == 1).alias("retained_users"),
            F.count_if(months_away > 1).alias("returning_users"),
        ),
        "order_month",
        step="month",
    )
    previous_counts = monthly_counts.select(
        F.add_months("order_month", 1).alias("order_month"),
        F.col("active_users").alias("before"),
    )
    lapsed_users = coalesce_zero("before") - F.col("retained_users")
    return monthly_counts.join(previous_counts, "order_month", "left").select(
        *monthly_counts.columns, lapsed_users.alias("lapsed_users")
    )


def count_rolling_buyers(
    facts: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct buyers per day over a trailing window of each length in ``window_days``.

    A visit counts only until the buyer's next visit, which makes the counts additive. Visits can
    therefore be pre-aggregated by date and coverage length before exploding to the days they cover.
    """
    max_window_days = F.lit(max(window_days))
    next_visit = F.lead("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    visits = (
        filter_not_null(facts, "user_id", "order_date")
        .select("user_id", "order_date")
        .distinct()
    )
    coverage_counts, metrics = checkpoint_with_metrics(
        visits.withColumn(
            "cover", F.least(F.datediff(next_visit, "order_date"), max_window_days)
        )
        .groupBy("order_date", "cover")
        .count(),
        last_day=F.max("order_date"),
    )
    age = F.col("age")
    counts = [
        F.sum(F.when(age < days, F.col("count"))).alias(f"users_{days}d")
        for days in window_days
    ]
    daily_counts = (
        coverage_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("cover") - 1))
        )
        .groupBy(F.date_add("order_date", age).alias("order_date"))
        .agg(*counts)
        .filter(F.col("order_date") <= date_literal(metrics["last_day"]))
    )
    return fill_date_gaps(daily_counts, "order_date")


def count_category_transitions(sales: DataFrame) -> DataFrame:
    """Count transitions between all category pairs on each buyer's successive purchase dates."""
    user_window = Window.partitionBy("user_id").orderBy("order_date")
    transitions = (
        filter_dated_sales(sales, "user_id", "category")
        .groupBy("user_id", "order_date")
        .agg(F.collect_set("category").alias("categories"))
        .withColumn("next_categories", F.lead("categories").over(user_window))
        .withColumn("from_category", F.explode("categories"))
        .withColumn("to_category", F.explode("next_categories"))
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_category"))
    return (
        transitions.groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn("from_share", safe_divide("transition_count", outgoing_total))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of first-time buyers."""
    return compute_cohort_retention(read_dataset(spark, data_dir, "raw_sales"))


def monthly_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's new, retained, returning and lapsed buyers."""
    return compute_buyer_flows(read_dataset(spark, data_dir, "raw_sales"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 30-day distinct buyer counts."""
    return count_rolling_buyers(read_dataset(spark, data_dir, "stored_facts"))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category transitions between buyers' successive purchase dates."""
    return count_category_transitions(read_dataset(spark, data_dir, "raw_sales"))
