"""Streaming upserts from the live order feed into stored tables.

The state store holds each order's latest message, including cancellations, so an out-of-order
message never overwrites a newer one. Each micro-batch contains only the affected orders, and
merging it into the tables is idempotent. Only the files containing those orders are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import sales_measures
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import enrich, total_price
from tillstar.plans.warehouse.changes import (
    NEW,
    get_latest_messages,
    drop_cancellations,
)
from tillstar.plans.warehouse.incremental import apply_order_changes
from tillstar.plans.warehouse.star import Warehouse
from tillstar.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    FACTS_SCHEMA,
    INT,
    MONEY,
    TEXT,
    struct_of,
)
from tillstar.scratch import checkpoint, new_scratch_path
from tillstar.sources.tables import DateLayout, Table, collect_distinct_values
from tillstar.streaming.runner import (
    Pace,
    apply_batches,
    deduplicate_messages,
    timely_feed,
)

LIVE_FACTS_SCHEMA = struct_of(FACTS_SCHEMA, message_id=BIGINT)
ACTIVE_ORDERS_SCHEMA = struct_of(
    order_id=BIGINT, order_date=DATE, category=TEXT, quantity=INT, total_price=AMOUNT
)
NET_REVENUE_SCHEMA = struct_of(
    order_date=DATE, category=TEXT, order_count=BIGINT, units=BIGINT, revenue=MONEY
)


def stream_star_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    grain: str | None = None,
) -> DataFrame:
    """Upsert one fact per active order into a star schema; return facts with product versions."""
    warehouse = Warehouse(spark, target, LIVE_FACTS_SCHEMA, grain)
    warehouse.products.recover()
    warehouse.facts.recover()

    def upsert_batch(latest_df: DataFrame) -> None:
        apply_order_changes(warehouse, latest_df)

    feed_df = pace.read(spark, data_dir, "sales_feed")
    apply_batches(
        get_latest_messages(feed_df), upsert_batch, warehouse.root, "star_upsert", pace
    )
    facts_df = warehouse.facts_with_versions()
    return facts_df.select(*facts_df.drop("message_id").columns, "message_id")


def stream_net_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    grain: str = "month",
) -> DataFrame:
    """Maintain daily revenue per category, net of corrections and cancellations."""
    root = target or new_scratch_path(spark, "net-revenue")
    layout = DateLayout("order_date", grain)
    orders_table = Table(
        spark, root, "standing_orders", ACTIVE_ORDERS_SCHEMA, layout
    ).recover()
    summary_table = Table(
        spark, root, "net_revenue", NET_REVENUE_SCHEMA, layout
    ).recover()

    def upsert_batch(latest_df: DataFrame) -> None:
        ids_df = latest_df.select("order_id")
        upserts_df = enrich(drop_cancellations(latest_df))
        affected_files = orders_table.files_holding(ids_df)
        previous_df = lookup_join(
            orders_table.read_files(affected_files), ids_df, "order_id", "semi"
        )
        affected_dates_df = previous_df.select("order_date").union(
            upserts_df.select("order_date")
        )
        affected_dates_df = checkpoint(affected_dates_df.distinct())
        stored_df = orders_table.read_days(
            collect_distinct_values(affected_dates_df, "order_date")
        )
        current_df = lookup_join(stored_df, ids_df, "order_id", "anti").union(
            upserts_df.select(*stored_df.columns)
        )
        grouped = current_df.groupBy("order_date", "category")
        # Write the summary first: merging the orders loses their previous dates, which a retry needs.
        summary_table.merge(
            affected_dates_df, grouped.agg(*sales_measures("order_count"))
        )
        orders_table.merge(ids_df, upserts_df, affected_files)

    feed_df = pace.read(spark, data_dir, "sales_feed")
    projected_df = feed_df.drop("user_id", "product_id", "product_name", "city")
    apply_batches(
        get_latest_messages(projected_df), upsert_batch, root, summary_table.name, pace
    )
    return summary_table.read()


def aggregate_hourly_orders(
    feed_df: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate new-order messages and aggregate them by hourly tumbling window and city."""
    new_orders_df = feed_df.filter(F.col("change_kind") == NEW)
    messages_df = new_orders_df.select(
        "message_id", "sent_at", "city", "price", "quantity"
    )
    return (
        total_price(deduplicate_messages(messages_df, max_delay))
        .groupBy(F.window("sent_at", "1 hour").start.alias("hour_start"), "city")
        .agg(*sales_measures("message_count"))
    )


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain new-order totals per hour and city."""
    root = target or new_scratch_path(spark, "hourly-revenue")
    name = "hourly_revenue"

    def upsert_batch(updates_df: DataFrame) -> None:
        table.merge(updates_df.select("hour_start", "city"), updates_df)

    with timely_feed(spark, data_dir, root, name, pace, max_delay) as (feed_df, pace):
        hourly_df = aggregate_hourly_orders(feed_df, max_delay)
        table = Table(
            spark, root, name, hourly_df.schema, DateLayout("hour_start")
        ).recover()
        apply_batches(hourly_df, upsert_batch, root, name, pace)
    return table.read()
