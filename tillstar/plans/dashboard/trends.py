"""Time series reports on sales.

Every report first aggregates sales to a daily or monthly grain. Window partitions are therefore
bounded by the date range, regardless of how many sales a city or category has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    GRAINS,
    month_number,
    period_start,
    truncate_to_grains,
)
from tillstar.functions.measures import (
    money_sum_or_zero,
    safe_divide,
    rolled_up_measures,
)
from tillstar.operators.calendars import fill_date_gaps
from tillstar.operators.rows import filter_not_null
from tillstar.plans.dashboard.breakdowns import aggregate_sales_by
from tillstar.sources.datasets import read_dataset, read_sales

_BASELINE_WEEKS = 8
_ANOMALY_FACTOR = 2


def aggregate_by_period(sales: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Sum sales per calendar period at each of ``grains``. Undated sales form a null period."""
    daily = aggregate_sales_by(sales, ["order_date"])
    periods = daily.select(
        "*", F.inline(truncate_to_grains(F.col("order_date"), grains))
    )
    return periods.groupBy("grain", "period_start").agg(*rolled_up_measures())


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue per category."""
    month = period_start(F.col("order_date"), "month").alias("order_month")
    monthly = (
        filter_not_null(sales, "order_date")
        .groupBy("category", month)
        .agg(money_sum_or_zero().alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy(
        month_number(F.col("order_month"))
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(category_window.rangeBetween(-months, -months))

    def compute_growth(previous: Column) -> Column:
        return F.when(previous > 0, safe_divide(F.col("revenue") - previous, previous))

    return monthly.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    ).withColumns(
        {
            "month_growth": compute_growth(F.col("previous_month_revenue")),
            "year_growth": compute_growth(F.col("previous_year_revenue")),
        }
    )


def compute_daily_city_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per city, filling gaps over the date range of all cities combined."""
    daily = (
        filter_not_null(sales, "city", "order_date")
        .groupBy("city", "order_date")
        .agg(money_sum_or_zero().alias("revenue"))
    )
    return fill_date_gaps(daily, "order_date", ["city"])


def add_rolling_sums(daily: DataFrame) -> DataFrame:
    """Add 7-day, 28-day and year-to-date sums to :func:`compute_daily_city_revenue` output."""
    city_window = Window.partitionBy("city").orderBy("order_date")
    year_window = Window.partitionBy("city", F.year("order_date")).orderBy("order_date")
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(city_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(city_window.rowsBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(
                year_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def detect_revenue_anomalies(daily: DataFrame) -> DataFrame:
    """Return rows of :func:`compute_daily_city_revenue` above twice or below half their baseline.

    The baseline is the median revenue for the same weekday over the previous eight weeks.
    """
    baseline_window = (
        Window.partitionBy("city", F.weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    history = F.col("history")
    revenue = F.col("revenue")
    mid_index = _BASELINE_WEEKS // 2
    baseline = (F.get(history, mid_index - 1) + F.get(history, mid_index)) / 2
    direction = F.when(revenue > baseline * _ANOMALY_FACTOR, "spike").when(
        revenue * _ANOMALY_FACTOR < baseline, "drop"
    )
    return (
        daily.withColumn(
            "history", F.sort_array(F.collect_list(revenue).over(baseline_window))
        )
        .filter(
            (F.size(history) == _BASELINE_WEEKS)
            & (baseline > 0)
            & direction.isNotNull()
        )
        .select(
            *daily.columns,
            baseline.cast("double").alias("baseline"),
            direction.alias("direction")
        )
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per day, week, month, quarter and year."""
    return aggregate_by_period(read_dataset(spark, data_dir, "stored_facts"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's month-over-month and year-over-year revenue growth."""
    return compute_monthly_growth(read_sales(spark, data_dir, "category"))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's daily revenue without gaps, with trailing and year-to-date sums."""
    return add_rolling_sums(
        compute_daily_city_revenue(read_dataset(spark, data_dir, "stored_facts"))
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag revenue spikes and drops per city, which can reveal promotions, outages or bad loads."""
    return detect_revenue_anomalies(
        compute_daily_city_revenue(read_dataset(spark, data_dir, "stored_facts"))
    )
