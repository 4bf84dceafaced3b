"""Sessionization of each user's live orders into shopping sessions.

Spark's session windows either drop late messages or rewrite all sessions in every batch, and they
process a whole session in one task. This module instead stores each session as *parts*: one partial
aggregate per product. Parts are mergeable, so a micro-batch combines its messages with the parts of
the affected sessions and never rereads a session's earlier messages.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import filter_not_null, total_price
from tillstar.plans.warehouse.changes import NEW
from tillstar.schemas import BIGINT, TIMESTAMP_NTZ, MONEY, TEXT, struct_of
from tillstar.scratch import checkpoint, checkpoint_with_metrics, new_scratch_path
from tillstar.sources.tables import DateLayout, Table
from tillstar.streaming.runner import Pace, apply_batches

SESSION_GAP = dt.timedelta(minutes=30)

SEEN_MESSAGES_SCHEMA = struct_of(message_id=BIGINT, sent_at=TIMESTAMP_NTZ)
_SESSION_KEY_SCHEMA = struct_of(
    user_id=BIGINT, first_at=TIMESTAMP_NTZ, last_at=TIMESTAMP_NTZ
)
SESSIONS_SCHEMA = struct_of(
    _SESSION_KEY_SCHEMA, message_count=BIGINT, product_count=BIGINT, revenue=MONEY
)
SESSION_PARTS_SCHEMA = struct_of(
    _SESSION_KEY_SCHEMA,
    product_id=TEXT,
    message_count=BIGINT,
    revenue=MONEY,
    batch=BIGINT,
)


def to_session_parts(messages_df: DataFrame) -> DataFrame:
    """Convert each message into the partial aggregate of a single-message session."""
    return messages_df.select(
        "user_id",
        F.col("sent_at").alias("first_at"),
        F.col("sent_at").alias("last_at"),
        "product_id",
        F.lit(1).alias("message_count"),
        F.col("total_price").alias("revenue"),
    )


def merge_session_parts(parts: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions that are at most ``gap`` apart, and re-aggregate their parts.

    Sessions starting in the same time bucket of length ``gap`` always merge. The window therefore
    runs over buckets, so its size is bounded by elapsed time rather than a user's message volume.
    """
    time_bucket = F.window("first_at", f"{int(gap.total_seconds())} seconds").start
    bucketed_df = parts.withColumn("slot", time_bucket)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session")
    session_bounds_df = checkpoint(
        bucketed_df.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("after_gap", F.col("first_at") > previous_end + F.lit(gap))
        .withColumn("session", F.count_if("after_gap").over(user_window))
        .select(
            "user_id",
            "slot",
            F.min("first_at").over(session_window),
            F.max("last_at").over(session_window),
        )
        .toDF("user_id", "slot", "first_at", "last_at")
    )
    return (
        lookup_join(
            bucketed_df.drop("first_at", "last_at"),
            session_bounds_df,
            ["user_id", "slot"],
        )
        .groupBy(*_SESSION_KEY_SCHEMA.names, "product_id")
        .agg(
            F.sum("message_count").alias("message_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def aggregate_sessions(parts: DataFrame) -> DataFrame:
    """Roll up the partial aggregates into one row per session."""
    return parts.groupBy(*_SESSION_KEY_SCHEMA.names).agg(
        F.sum("message_count").alias("message_count"),
        F.count("product_id").alias("product_count"),
        money_sum("revenue").alias("revenue"),
    )


def add_messages(seen: Table, parts: Table, sessions: Table, batch: DataFrame) -> None:
    """Merge the unseen messages in ``batch`` into their users' sessions.

    Sessions are written first, then their parts, then the message IDs. Parts are tagged with the
    smallest message ID of the batch that wrote them, so a retried batch is never double-counted.
    """
    keys_df = batch.select(*SEEN_MESSAGES_SCHEMA.names)
    unseen_df = batch.distinct().join(
        seen.read_files(seen.files_holding(keys_df)), "message_id", "anti"
    )
    unseen_df, batch_metrics = checkpoint_with_metrics(
        unseen_df, batch=F.min("message_id"), since=F.min("sent_at")
    )
    if batch_metrics["batch"] is None:
        return
    time_ranges_df = unseen_df.groupBy("user_id").agg(
        (F.min("sent_at") - SESSION_GAP).alias("since"),
        (F.max("sent_at") + SESSION_GAP).alias("until"),
    )
    recent_parts_df = parts.read_between(
        (batch_metrics["since"] - SESSION_GAP).date(), None
    )
    affected_df, retry_metrics = checkpoint_with_metrics(
        lookup_join(recent_parts_df, time_ranges_df, "user_id", "inner")
        .filter(
            (F.col("last_at") >= F.col("since")) & (F.col("first_at") <= F.col("until"))
        )
        .select(*SESSION_PARTS_SCHEMA.names),
        parts=F.count_if(F.col("batch") == batch_metrics["batch"]),
    )
    if not retry_metrics["parts"]:
        merged_df = checkpoint(
            merge_session_parts(
                affected_df.drop("batch").unionByName(to_session_parts(unseen_df))
            )
        )
        old_keys_df, new_keys_df = (
            df.select(*_SESSION_KEY_SCHEMA.names) for df in (affected_df, merged_df)
        )
        sessions.merge(
            checkpoint(old_keys_df.union(new_keys_df).distinct()),
            aggregate_sessions(merged_df),
        )
        parts.merge(
            old_keys_df.distinct(),
            merged_df.withColumn("batch", F.lit(batch_metrics["batch"])),
        )
    seen.append(unseen_df)


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of shopping sessions. A late-arriving order can still merge two sessions."""
    root = target or new_scratch_path(spark, "sessions")
    session_layout = DateLayout("last_at", "week")
    seen_table = Table(
        spark,
        root,
        "seen_messages",
        SEEN_MESSAGES_SCHEMA,
        DateLayout("sent_at", "week"),
    )
    parts_table = Table(
        spark, root, "session_parts", SESSION_PARTS_SCHEMA, session_layout
    )
    sessions_table = Table(spark, root, "sessions", SESSIONS_SCHEMA, session_layout)
    new_orders_df = pace.read(spark, data_dir, "sales_feed").filter(
        F.col("change_kind") == NEW
    )
    messages_df = total_price(filter_not_null(new_orders_df, "user_id")).select(
        *SEEN_MESSAGES_SCHEMA.names, "user_id", "product_id", "total_price"
    )
    process_batch = partial(
        add_messages,
        seen_table.recover(),
        parts_table.recover(),
        sessions_table.recover(),
    )
    apply_batches(messages_df, process_batch, root, sessions_table.name, pace)
    return sessions_table.read()
