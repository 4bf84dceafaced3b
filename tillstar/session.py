"""Spark session setup with the recommended settings for the jobs. All settings are optional."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_TASK_BYTES = 1 << 20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to skip the sort when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Raw zones hold many small files; the default 4 MB open cost spreads them over too many tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillstar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution cannot coalesce.

    Uses the session setting, or one partition per core if it is unset in local mode.
    """
    if is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partition_count(spark: SparkSession, total_bytes: float) -> int:
    """Estimate the partition count for data that expands to about ``total_bytes`` after a shuffle.

    Adaptive query execution sees only the shuffled bytes, so it would make these partitions too
    large. Target its advisory partition size, or less if needed to keep all cores busy.
    """
    setting = spark.conf.get(_TASK_BYTES_SETTING, "64m")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    )
    task_bytes = max(
        min(advisory_bytes, total_bytes / spark.sparkContext.defaultParallelism),
        _MIN_TASK_BYTES,
    )
    return max(math.ceil(total_bytes / task_bytes), 1)
