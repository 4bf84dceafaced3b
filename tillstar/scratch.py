"""Materialize intermediate results to storage that survives executor loss.

Everything is written under the shared scratch directory set by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.session import is_local_mode
from tillstar.sources.filesystem import Folder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tillstar-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def spool(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. That
    suits large intermediates, and iterative self-joins whose size estimates would otherwise
    compound. The files go to a new, unique directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spool")
    df.write.parquet(path, compression=compression)
    Folder(spark, path).release_at_exit()
    return spark.read.schema(df.schema).parquet(path)
