"""Change data capture (CDC) helpers for the feed of new, amended and cancelled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW, CANCEL = "new", "cancel"

_MESSAGE_ORDER_COLUMNS = ["sent_at", "message_id"]


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each order, by ``sent_at`` and then ``message_id``.

    A plain aggregation is unaffected by redeliveries and arrival order, partially aggregates hot
    keys before the shuffle, and works for both streaming and batch input.
    """
    payload_columns = [
        name
        for name in feed.columns
        if name not in ("order_id", *_MESSAGE_ORDER_COLUMNS)
    ]
    latest_message = F.max(F.struct(*_MESSAGE_ORDER_COLUMNS, *payload_columns))
    return (
        feed.groupBy("order_id")
        .agg(latest_message.alias("last"))
        .select("order_id", "last.*")
    )


def drop_cancellations(messages: DataFrame) -> DataFrame:
    """Filter out cancellation messages."""
    return messages.filter(F.col("change_kind") != CANCEL)
