"""Streaming alerts for suspicious orders in the live feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import filter_not_null, total_price
from tillstar.plans.warehouse.changes import CANCEL, NEW, drop_cancellations
from tillstar.scratch import new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.streaming.runner import (
    Pace,
    append_to_table,
    deduplicate_messages,
    timely_feed,
)


def price_alerts(
    feed_df: DataFrame, catalog_df: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Return the messages with an unknown product, or a missing or out-of-range price.

    Deduplication runs after the filter, so the state store only holds the IDs of alerts.
    """
    limits_df = catalog_df.select("product_id", "min_price", "max_price")
    price = F.col("price")
    min_price = F.col("min_price")
    max_price = F.col("max_price")
    reason = (
        F.when(min_price.isNull(), "unknown_product")
        .when(price.isNull(), "no_price")
        .when(price < min_price, "too_low")
        .when(price > max_price, "too_high")
    )
    violated_limit = F.when(price < min_price, min_price).when(
        price > max_price, max_price
    )
    orders_df = drop_cancellations(feed_df).select(
        "message_id", "sent_at", "order_id", "product_id", "price"
    )
    checked_df = lookup_join(orders_df, limits_df, "product_id").select(
        *orders_df.columns, reason.alias("reason"), violated_limit.alias("price_limit")
    )
    return deduplicate_messages(filter_not_null(checked_df, "reason"), max_delay).drop(
        "event_time"
    )


def quick_cancellations(
    feed_df: DataFrame,
    max_interval: dt.timedelta = dt.timedelta(hours=1),
    max_delay: str | None = None,
) -> DataFrame:
    """Join each new order to the cancellations sent at most ``max_interval`` after it.

    The join key includes a time bucket of that length, which spreads a hot order's messages across
    tasks and limits comparisons to the same or an adjacent bucket.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(timestamp) / max_interval.total_seconds())

    def select_messages(change_kind: str, *columns: str) -> DataFrame:
        filtered_df = total_price(feed_df.filter(F.col("change_kind") == change_kind))
        return deduplicate_messages(
            filtered_df.select("message_id", "sent_at", "order_id", *columns), max_delay
        )

    event_time = F.col("event_time")
    orders_df = select_messages(NEW, "user_id", "total_price").withColumn(
        "slot", to_time_bucket(event_time)
    )
    cancels_df = select_messages(CANCEL).withColumn(
        "slot",
        F.explode(F.array(to_time_bucket(event_time) - 1, to_time_bucket(event_time))),
    )
    ordered_at = F.col("new.event_time")
    cancelled_at = F.col("cancel.event_time")
    join_conditions = [
        F.col("new.order_id") == F.col("cancel.order_id"),
        F.col("new.slot") == F.col("cancel.slot"),
        cancelled_at >= ordered_at,
        cancelled_at <= ordered_at + F.lit(max_interval),
    ]
    return (
        orders_df.alias("new")
        .join(cancels_df.alias("cancel"), join_conditions)
        .select(
            F.col("new.message_id").alias("new_message_id"),
            F.col("cancel.message_id").alias("cancel_message_id"),
            "new.order_id",
            "user_id",
            F.col("new.sent_at").alias("ordered_at"),
            F.col("cancel.sent_at").alias("cancelled_at"),
            "total_price",
        )
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    max_delay: str | None = None,
) -> DataFrame:
    """Append an alert for each invalid price or unknown product to a table, and return the table."""
    catalog_df = read_dataset(spark, data_dir, "product_catalog")
    root = target or new_scratch_path(spark, "alerts")
    name = "price_alerts"
    with timely_feed(spark, data_dir, root, name, pace, max_delay) as (feed_df, pace):
        return append_to_table(
            price_alerts(feed_df, catalog_df, max_delay), root, name, pace
        )


def stream_quick_cancellations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    max_delay: str | None = None,
) -> DataFrame:
    """Append every order cancelled within an hour to a table, whichever message arrives first."""
    root = target or new_scratch_path(spark, "alerts")
    name = "quick_cancellations"
    with timely_feed(spark, data_dir, root, name, pace, max_delay) as (feed_df, pace):
        return append_to_table(
            quick_cancellations(feed_df, max_delay=max_delay), root, name, pace
        )
