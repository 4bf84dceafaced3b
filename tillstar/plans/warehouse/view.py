"""The dashboard's materialized analytics view, partitioned by month and sorted by date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import period_start
from tillstar.functions.keys import row_hash
from tillstar.functions.measures import money_sum, coalesce_zero
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import enrich, select_and_rename
from tillstar.plans.warehouse.changes import get_latest_messages, drop_cancellations
from tillstar.plans.warehouse.star import Warehouse, build_analytics_rows
from tillstar.schemas import ANALYTICS_VIEW_SCHEMA, VERSION_COLUMNS
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset
from tillstar.sources.tables import PERIOD_COLUMN, Table


def store_view(spark: SparkSession, data_dir: str, target: str | None = None) -> Table:
    """Rebuild the view under ``target`` from its star schema, falling back to ``data_dir``."""
    warehouse = Warehouse(spark, target)
    return warehouse.replace_view(*warehouse.star_or(data_dir))


def open_view(spark: SparkSession, data_dir: str, target: str | None = None) -> Table:
    """Open the view under ``target``, materializing it first if it does not exist."""
    warehouse = Warehouse(spark, target)
    if not warehouse.view.exists():
        store_view(spark, data_dir, warehouse.root)
    return warehouse.view


def read_sales_slice(
    view: Table,
    start: dt.date | None = None,
    end: dt.date | None = None,
    **among: Sequence
) -> DataFrame:
    """Read sales in ``[start, end)``, filtered to the values that ``among`` lists per column."""
    sales = view.read_between(start, end)
    for column, values in among.items():
        sales = sales.filter(F.col(column).isin(list(values)))
    return sales


def apply_feed_to_view(view: Table, feed: DataFrame) -> DataFrame:
    """Merge the order feed into the view, rewriting only files with updated or deleted sales.

    Returns one row per month with the number of sales removed and added, and the new totals.
    """
    latest_messages = checkpoint(get_latest_messages(feed))
    order_ids = latest_messages.select("order_id")
    upserts = _to_view_rows(drop_cancellations(latest_messages))
    affected_files = view.recover().files_holding(order_ids)
    removed_counts = checkpoint(
        lookup_join(view.read_files(affected_files), order_ids, "order_id", "semi")
        .groupBy("order_date")
        .agg(F.count("*").alias("removed"))
    )
    view.merge(order_ids, upserts, affected_files)
    return (
        view.read()
        .select("order_date", "quantity", "total_price", F.lit(1).alias("stored"))
        .unionByName(removed_counts, allowMissingColumns=True)
        .unionByName(
            upserts.select("order_date", F.lit(1).alias("added")),
            allowMissingColumns=True,
        )
        .groupBy(view.layout.period().alias("order_month"))
        .agg(
            coalesce_zero(F.sum("removed")).alias("removed_count"),
            F.count("added").alias("added_count"),
            F.bool_or(F.col("stored").isNull()).alias("rewritten"),
            F.count("stored").alias("sale_count"),
            F.sum("quantity").alias("units"),
            money_sum().alias("revenue"),
        )
    )


def find_stale_months(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count the missing and extra rows for each month where ``actual`` differs from ``expected``.

    Checksums (sums of 64-bit row hashes) identify these months without shuffling individual sales.
    Only their rows are then compared in full, including duplicates.
    """
    columns = ANALYTICS_VIEW_SCHEMA.names
    month_col = "order_month"
    combined = expected.withColumn("sign", F.lit(1)).unionByName(
        actual.withColumn("sign", F.lit(-1))
    )
    combined = combined.withColumn(
        month_col, period_start(F.col("order_date"), "month")
    )
    sign, count_diff = F.col("sign"), F.col("surplus")
    stale_months = checkpoint(
        combined.groupBy(month_col)
        .agg(
            F.count_if(sign > 0).alias("star_rows"),
            F.count_if(sign < 0).alias("view_rows"),
            F.sum(row_hash(*columns).cast("decimal(20,0)") * sign).alias("balance"),
        )
        .filter(F.col("balance") != 0)
    )
    differences = (
        lookup_join(
            combined, stale_months.select(month_col), month_col, "semi", null_safe=True
        )
        .groupBy(month_col, *columns)
        .agg(F.sum(sign).alias("surplus"))
        .groupBy(month_col)
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
        )
    )
    return lookup_join(
        stale_months.drop("balance"), checkpoint(differences), month_col, null_safe=True
    )


def _to_view_rows(sales: DataFrame) -> DataFrame:
    """Convert raw sales to view rows. As in the star join, null product ids get null attributes."""
    has_product_id = F.col("product_id").isNotNull()
    attributes = {name: F.when(has_product_id, F.col(name)) for name in VERSION_COLUMNS}
    return enrich(sales).withColumns(attributes).select(*ANALYTICS_VIEW_SCHEMA.names)


def refresh_analytics_view(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully refresh the analytics view from the stored star schema and read it back."""
    return store_view(spark, data_dir, target).read()


def view_date_slice(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: dt.date = dt.date(2024, 2, 15),
    end: dt.date = dt.date(2024, 5, 10),
    cities: Sequence[str] = ("Quorvale", "Port Ysmerre", "Drummoq, Upper"),
    categories: Sequence[str] = ("Workshop", "Kitchenware", "Outdoor"),
) -> DataFrame:
    """Filter the view by date range, city and category, pruning partitions outside the range."""
    view = open_view(spark, data_dir, target)
    return read_sales_slice(view, start, end, city=cities, category=categories)


def refresh_changed_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the view from the order feed and report the changes per month."""
    feed = read_dataset(spark, data_dir, "sales_feed")
    return apply_feed_to_view(open_view(spark, data_dir, target), feed)


def view_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the sales in each monthly partition of the view, showing what a date filter scans."""
    partition_stats = open_view(spark, data_dir, target).storage()
    return select_and_rename(
        partition_stats, {PERIOD_COLUMN: "order_month", "row_count": "sale_count"}
    )


def stale_view_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months where the materialized view is out of sync with its star schema."""
    facts = read_dataset(spark, data_dir, "stored_facts")
    expected = build_analytics_rows(
        facts, read_dataset(spark, data_dir, "stored_products")
    )
    return find_stale_months(expected, read_dataset(spark, data_dir, "stored_view"))
