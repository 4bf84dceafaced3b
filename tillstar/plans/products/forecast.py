"""Forecast daily category demand as an exponentially weighted level times weekly seasonality."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import coalesce_zero, safe_divide
from tillstar.operators.calendars import fill_date_gaps
from tillstar.operators.rows import filter_dated_sales
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset

_HALF_LIFE_DAYS = 21
# Daily units at which a category's own seasonality has the same weight as the shop-wide prior.
_PATTERN_PRIOR_UNITS = 50
# Order quantities are capped at this many standard deviations above the mean, on a log scale.
_BULK_DEVIATIONS = 4
# Daily totals are capped at this multiple of the category's 95th percentile over days with sales.
_SPIKE_FACTOR = 1.5


def forecast_demand(sales: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Forecast daily units per category for ``days`` from ``start``, using only earlier sales.

    ``actual_units`` holds observed sales. ``naive_units`` is a seasonal naive baseline that repeats
    the last week before ``start``.
    """
    order_date = F.col("order_date")
    weekday = F.weekday("order_date").alias("weekday")
    order_counts = checkpoint(
        filter_dated_sales(sales, "category")
        .filter(
            (F.col("quantity") > 0) & (order_date < start + dt.timedelta(days=days))
        )
        .groupBy("category", "order_date", "quantity")
        .count()
    )
    history = order_counts.filter(order_date < start)
    units = F.sum(F.col("quantity") * F.col("count"))
    actual = (
        order_counts.filter(order_date >= start)
        .groupBy("category", order_date)
        .agg(units.alias("actual"))
    )
    last_week = history.filter(order_date >= start - dt.timedelta(days=7))
    naive = last_week.groupBy("category", weekday).agg(units.alias("naive"))
    forecast = _forecast_by_weekday(_compute_daily_demand(history), start)
    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    )
    return (
        history.select("category")
        .distinct()
        .withColumn("order_date", horizon)
        .select("*", weekday)
        .join(actual, ["category", "order_date"], "left")
        .join(naive, ["category", "weekday"], "left")
        .join(forecast, ["category", "weekday"], "left")
        .select(
            "category",
            "order_date",
            *[
                coalesce_zero(name).alias(f"{name}_units")
                for name in ("actual", "naive", "forecast")
            ],
        )
    )


def _compute_daily_demand(history: DataFrame) -> DataFrame:
    """Sum orders and units for every category and day, capping bulk orders and one-off spikes."""
    count = F.col("count")
    log_quantity = F.log("quantity")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count) / F.sum(count)

    stddev = F.sqrt(
        F.abs(weighted_mean(log_quantity**2) - weighted_mean(log_quantity) ** 2)
    )
    (quantity_cap,) = history.agg(
        F.round(F.exp(weighted_mean(log_quantity) + _BULK_DEVIATIONS * stddev))
    ).first()
    daily = history.groupBy("category", "order_date").agg(
        F.sum(count).alias("orders"),
        F.sum(F.least("quantity", F.lit(quantity_cap)) * count).alias("units"),
    )

    def cap_spikes(column: str) -> Column:
        p95 = F.percentile(column, 0.95).over(Window.partitionBy("category"))
        return F.least(column, F.ceil(p95 * _SPIKE_FACTOR))

    daily = daily.withColumns(
        {column: cap_spikes(column) for column in ("orders", "units")}
    )
    return fill_date_gaps(daily, "order_date", ["category"])


def _forecast_by_weekday(daily: DataFrame, start: dt.date) -> DataFrame:
    weight = F.pow(0.5, F.datediff(F.lit(start), "order_date") / _HALF_LIFE_DAYS)
    weekday_stats = checkpoint(
        daily.groupBy("category", F.weekday("order_date").alias("weekday")).agg(
            F.avg("units").alias("usual_units"),
            F.avg("orders").alias("usual_orders"),
            F.sum(weight * F.col("units")).alias("recent_units"),
            F.sum(weight).alias("recent_days"),
        )
    )
    global_units = dict(weekday_stats.groupBy("weekday").sum("usual_units").collect())
    global_mean = sum(global_units.values()) / 7 or 1
    global_seasonality = F.get(
        F.lit([global_units.get(day, 0) / global_mean for day in range(7)]), "weekday"
    )
    seasonality = F.col("usual_units") + _PATTERN_PRIOR_UNITS * global_seasonality

    def sum_over_week(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("category"))

    expected_units = seasonality * safe_divide(
        sum_over_week("recent_units"), sum_over_week(seasonality * F.col("recent_days"))
    )
    expected_orders = expected_units * safe_divide(
        sum_over_week("usual_orders"), sum_over_week("usual_units")
    )
    # Below ln 2 expected orders, most days have none (Poisson), so 0 minimises the absolute error.
    forecast = F.when(expected_orders >= math.log(2), F.round(expected_units, 6))
    return weekday_stats.select("category", "weekday", forecast.alias("forecast"))


def forecast_category_units(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 6, 3)
) -> DataFrame:
    """Forecast four weeks of daily demand per category, alongside actual units sold."""
    return forecast_demand(read_dataset(spark, data_dir, "raw_sales"), start)
