"""Ad hoc chart queries against the denormalised analytics view."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import GRAINS, period_start
from tillstar.functions.measures import money_sum, safe_divide
from tillstar.operators.joins import lookup_join
from tillstar.plans.warehouse.view import open_view, read_sales_slice
from tillstar.schemas import ANALYTICS_VIEW_SCHEMA
from tillstar.scratch import checkpoint
from tillstar.sources.tables import Table

MEASURES: dict[str, Callable[[], Column]] = {
    "sale_count": lambda: F.count("*"),
    "units": lambda: F.sum("quantity"),
    "revenue": money_sum,
    "order_count": lambda: F.count_distinct("order_id"),
    "user_count": lambda: F.count_distinct("user_id"),
    "average_sale": lambda: safe_divide(F.sum("total_price"), F.count("total_price")),
    "average_price": lambda: safe_divide(F.sum("price"), F.count("price")),
    "smallest_sale": lambda: F.min("total_price"),
    "largest_sale": lambda: F.max("total_price"),
}

# Inclusive lower and upper bounds; None means unbounded.
Bounds = tuple[Decimal | int | None, Decimal | int | None]


@dataclass(frozen=True)
class Chart:
    """Query specification for one chart.

    Attributes:
        measures: names from :data:`MEASURES`.
        group_by: columns of the view; each combination of their values is one series.
        grain: granularity of the time axis, returned as ``period_start``.
        start, end: date range, with ``end`` exclusive. Months outside the range are not read.
        among: allowed values per column.
        between: inclusive bounds per column, applied before aggregation.
        having: inclusive bounds per measure, applied to each aggregated data point.
        top: maximum number of series, ranked by the first measure over the whole date range. Only
            series with a data point that satisfies ``having`` are eligible.
    """

    measures: Sequence[str]
    group_by: Sequence[str] = ()
    grain: str | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    among: Mapping[str, Sequence] = field(default_factory=dict)
    between: Mapping[str, Bounds] = field(default_factory=dict)
    having: Mapping[str, Bounds] = field(default_factory=dict)
    top: int | None = None

    def __post_init__(self):
        if not self.measures:
            raise ValueError("a chart needs a measure")
        if self.top is not None and (self.top < 1 or not self.group_by):
            raise ValueError("top needs a positive number and columns to group by")
        _validate_names(self.measures, MEASURES)
        _validate_names(self.having, self.measures)
        _validate_names(
            [*self.group_by, *self.among, *self.between], ANALYTICS_VIEW_SCHEMA.names
        )
        _validate_names([self.grain] if self.grain else [], GRAINS)


def _validate_names(names: Sequence[str], allowed: Sequence[str]) -> None:
    for name in names:
        if name not in allowed:
            raise ValueError(f"{name!r} is not one of {', '.join(allowed)}")


STANDARD_CHARTS = {
    "headline": Chart(
        ["revenue", "units", "order_count", "user_count", "average_sale"]
    ),
    "monthly_sales": Chart(["revenue", "units", "sale_count"], grain="month"),
    "category_mix": Chart(["revenue", "units", "average_price"], ["category"]),
    "best_products": Chart(["revenue", "units"], ["product_name"], top=10),
    "leading_cities": Chart(
        ["revenue", "sale_count"], ["city"], grain="quarter", top=5
    ),
    "large_sales": Chart(
        ["sale_count", "largest_sale"],
        ["city", "category"],
        between={"total_price": (1000, None)},
        having={"sale_count": (2, None)},
    ),
}


def compute_chart(view: Table, chart: Chart) -> DataFrame:
    """Compute one chart: a row per series and period, with a column per measure."""
    sales = _filter_by_bounds(
        read_sales_slice(view, chart.start, chart.end, **chart.among), chart.between
    )
    measures = [MEASURES[name]().alias(name) for name in chart.measures]
    group_keys = list(chart.group_by)
    if chart.grain:
        group_keys.insert(
            0, period_start(F.col("order_date"), chart.grain).alias("period_start")
        )
    points = _filter_by_bounds(sales.groupBy(*group_keys).agg(*measures), chart.having)
    if not chart.top:
        return points
    sort_order = [
        F.desc_nulls_last(chart.measures[0]),
        *map(F.asc_nulls_last, chart.group_by),
    ]
    if not chart.grain:
        return points.orderBy(*sort_order).limit(chart.top)

    def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
        series_keys = checkpoint(series.select(*chart.group_by).distinct())
        return lookup_join(df, series_keys, chart.group_by, "semi", null_safe=True)

    totals = sales.groupBy(*chart.group_by).agg(measures[0])
    eligible_series = filter_by_series(totals, points) if chart.having else totals
    return filter_by_series(
        points, eligible_series.orderBy(*sort_order).limit(chart.top)
    )


def compute_charts(view: Table, charts: Mapping[str, Chart]) -> DataFrame:
    """Union the results of several charts. Columns that a ``chart`` does not use are null."""
    results = [
        compute_chart(view, chart).withColumn("chart", F.lit(name))
        for name, chart in charts.items()
    ]
    combined = reduce(lambda left, right: left.unionByName(right, True), results)
    column_order = ["chart", "period_start", *ANALYTICS_VIEW_SCHEMA.names, *MEASURES]
    return combined.select(*sorted(combined.columns, key=column_order.index))


def _filter_by_bounds(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    for column, (low, high) in bounds.items():
        if low is not None:
            df = df.filter(F.col(column) >= low)
        if high is not None:
            df = df.filter(F.col(column) <= high)
    return df


def adhoc_chart_queries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    charts: Mapping[str, Chart] = STANDARD_CHARTS,
) -> DataFrame:
    """Run a dashboard page's chart queries against the materialised view."""
    return compute_charts(open_view(spark, data_dir, target), charts)
