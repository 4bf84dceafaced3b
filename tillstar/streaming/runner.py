"""Helpers for running streaming queries that resume from checkpoints.

A job stores its tables and checkpoints under one target directory. Restarting it with the same
target retries any interrupted micro-batch and continues with the unprocessed files.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.schemas import FEED_SCHEMA
from tillstar.session import PARTITIONS_SETTING, get_shuffle_partitions
from tillstar.sources.datasets import stream_dataset
from tillstar.sources.filesystem import Folder
from tillstar.sources.tables import Table

# State grows with the number of orders, so use RocksDB to keep it on disk, off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Execution options for a streaming query.

    Attributes:
        files_per_batch: maximum number of input files per micro-batch.
        every: processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available files and then stops.
        upstream: a query that feeds this one. If it fails, this query fails too.
    """

    files_per_batch: int = 1000
    every: str | None = None
    upstream: StreamingQuery | None = None

    def read(self, spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
        """Read a dataset as a stream, with at most ``files_per_batch`` files per micro-batch."""
        return stream_dataset(spark, data_dir, dataset, self.files_per_batch)


@contextmanager
def timely_feed(
    spark: SparkSession,
    data_dir: str,
    root: str,
    name: str,
    pace: Pace,
    max_delay: str | None,
) -> Iterator[tuple[DataFrame, Pace]]:
    """Yield the order feed and the stream options for the query ``name``.

    A watermark silently drops late rows. If ``max_delay`` is set, an upstream query therefore routes
    messages beyond that delay to the table ``<name>_too_late`` and forwards the rest.
    """
    feed_df = pace.read(spark, data_dir, "sales_feed")
    if max_delay is None:
        yield feed_df, pace
        return
    folder = Folder(spark, root)
    late_table = Table(spark, root, f"{name}_too_late", FEED_SCHEMA).recover()
    on_time_dir = f"_progress/{name}-timely"

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two state files so a retry can still read the previous batch's state.
        previous_path, current_path = (
            f"{on_time_dir}/newest-{n % 2}.json" for n in (batch_id - 1, batch_id)
        )
        high_water_mark = F.lit(folder.read_json(previous_path).get("sent_at")).cast(
            "timestamp_ntz"
        )
        is_late = (
            F.col("sent_at") <= high_water_mark - F.lit(max_delay).cast("interval")
        ).eqNullSafe(True)
        late_table.merge(
            batch_df.filter(is_late).select("message_id"),
            batch_df.filter(is_late).distinct(),
        )
        batch_df.filter(~is_late).write.parquet(
            f"{root}/{on_time_dir}/sales_feed.parquet", "append"
        )
        (max_sent_at,) = batch_df.agg(
            F.greatest(F.max("sent_at"), high_water_mark).cast("string")
        ).first()
        folder.write_json(current_path, {"sent_at": max_sent_at})

    folder.make_folder(f"{on_time_dir}/sales_feed.parquet")
    routing_query = _start(
        spark,
        feed_df.writeStream.foreachBatch(route_batch),
        root,
        late_table.name,
        pace,
    )
    try:
        if not pace.every:
            routing_query.awaitTermination()
        # Reading all available files at once keeps the downstream watermark behind the upstream one.
        downstream_options = replace(
            pace, files_per_batch=2**31 - 1, upstream=routing_query
        )
        yield downstream_options.read(
            spark, f"{root}/{on_time_dir}", "sales_feed"
        ), downstream_options
    finally:
        routing_query.stop()


def deduplicate_messages(
    messages_df: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Drop duplicate messages and add ``event_time``, which is ``sent_at`` interpreted as UTC.

    By default, arbitrarily late messages are accepted, so every ID stays in state. A ``max_delay``
    such as ``"7 days"`` lets Spark evict older IDs; in that case, read from :func:`timely_feed`.
    """
    sent_at_utc = F.concat(F.col("sent_at").cast("string"), F.lit("Z")).cast(
        "timestamp_ltz"
    )
    messages_df = _deduplicate_within_batches(messages_df).withColumn(
        "event_time", sent_at_utc
    )
    if max_delay is None:
        return messages_df.dropDuplicates(["message_id"])
    watermarked_df = messages_df.withWatermark("event_time", max_delay)
    return watermarked_df.dropDuplicates(["message_id", "event_time"])


def _deduplicate_within_batches(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so a burst of redeliveries of
    one message would otherwise all go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indices)

    return messages_df.mapInArrow(deduplicate_batches, messages_df.schema)


def append_to_table(
    stream_df: DataFrame, root: str, name: str, pace: Pace
) -> DataFrame:
    """Append each row of ``stream_df`` exactly once to a Parquet table, and return the table."""
    spark = stream_df.sparkSession
    path = f"{root}/{name}"
    _run(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        root,
        name,
        pace,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def apply_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    root: str,
    name: str,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows. It must be idempotent.

    Each batch is materialized first, so the callback can read it repeatedly without repeating state
    updates. Its plans also get adaptive query execution, which Spark disables for stateful streams.
    """
    spark = stream_df.sparkSession
    path = f"{root}/_pending/{name}-batch"

    def materialize_and_process(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(path)
        process_batch(spark.read.schema(batch_df.schema).parquet(path))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
    _run(spark, writer, root, name, pace)


def _start(
    spark: SparkSession, writer: DataStreamWriter, root: str, name: str, pace: Pace
) -> StreamingQuery:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{root}/_progress/{name}").trigger(
        **trigger
    )
    shuffle_settings = {PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}
    with _temporary_default_settings(spark, _STATE_SETTINGS | shuffle_settings):
        return writer.start()


def _run(
    spark: SparkSession, writer: DataStreamWriter, root: str, name: str, pace: Pace
) -> None:
    query = _start(spark, writer, root, name, pace)
    try:
        while not query.awaitTermination(1):
            if pace.upstream and (upstream_error := pace.upstream.exception()):
                raise upstream_error
    finally:
        query.stop()


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. A query keeps those it started with."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
