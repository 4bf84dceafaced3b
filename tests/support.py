"""Helpers for building small datasets and comparing results."""

import datetime as dt
import itertools
import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.session import build_session
from tillstar.sources.datasets import DATASET_SCHEMAS

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def start_session() -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` on the nth call to a method and assert that it propagates."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count planned shuffles containing a column, directly or in a ``first`` aggregation buffer."""
    shuffles = [
        node for node in get_query_plan(df).split("\n\n") if ") Exchange\n" in node
    ]
    return sum(bool(re.search(rf"\b({column}|valueSet)#", node)) for node in shuffles)


@contextmanager
def watching_plans(
    spark: SparkSession, inspect: Callable[[str], None]
) -> Iterator[None]:
    """Call ``inspect`` with the query plan of every checkpoint and Parquet write in the block."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def inspect_and_checkpoint(df, *args, **kwargs):
        inspect(get_query_plan(df))
        return original_checkpoint(df, *args, **kwargs)

    def inspect_and_write(writer, *args, **kwargs):
        inspect(get_query_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    with (
        patch.object(df_class, "checkpoint", inspect_and_checkpoint),
        patch.object(DataFrameWriter, "parquet", inspect_and_write),
    ):
        yield


@contextmanager
def watching_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage in map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        if stage and stage.numCompletedTasks:
            stage_metrics.append(jvm_sc.statusStore().lastStageAttempt(stage.stageId))


def list_data_files(directory: Path) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_sale(order_id=1, **values) -> dict:
    """Return a raw sale row, overriding the defaults with ``values``."""
    row = {
        "order_id": order_id,
        "user_id": 1,
        "product_id": "A",
        "product_name": "Kettle",
        "category": "Kitchenware",
        "price": 10,
        "quantity": 1,
        "order_date": "2024-03-01",
        "city": "Quorvale",
        **values,
    }
    return {**row, "price": money(row["price"])}


def make_fact(order_id=1, **values) -> dict:
    """Return a fact table row, overriding the defaults with ``values``."""
    row = {
        "order_id": order_id,
        "user_id": 1,
        "product_key": 1,
        "order_date": "2024-03-01",
        "city": "Quorvale",
        "quantity": 1,
        "total_price": 10,
        **values,
    }
    date = row["order_date"] and day(str(row["order_date"]))
    return {**row, "order_date": date, "total_price": money(row["total_price"])}


def version(
    product_key, product_id="A", name="Kettle", category="Kitchenware", price=10
) -> dict:
    """Return a row of the stored product dimension."""
    return {
        "product_key": product_key,
        "product_id": product_id,
        "product_name": name,
        "category": category,
        "price": money(price),
    }


def make_catalog_row(
    product_id, name="Kettle", category="Kitchenware", low=5, high=20
) -> dict:
    """Return a row of the product catalog."""
    return {
        "product_id": product_id,
        "product_name": name,
        "category": category,
        "min_price": money(low),
        "max_price": money(high),
    }


def make_message(message_id, minute, kind, order_id, **values) -> dict:
    """Return a change feed message sent ``minute`` minutes into July 2025."""
    sent_at = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=minute)
    header = {"message_id": message_id, "sent_at": sent_at, "change_kind": kind}
    return {**header, **make_sale(order_id, **values)}


def make_upload(upload_id, object_key, csv_text, days=0, bucket="shop") -> dict:
    """Return an upload record timestamped ``days`` days into 2024."""
    return {
        "upload_id": upload_id,
        "bucket_name": bucket,
        "object_key": object_key,
        "uploaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=days),
        "csv_text": csv_text,
    }


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_datasets(data_dir: Path, **datasets: Iterable[dict]) -> str:
    """Append one Parquet part file to each named dataset in ``data_dir``."""
    for name, rows in datasets.items():
        dataset_dir = data_dir / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(DATASET_SCHEMAS[name]))
        part_path = dataset_dir / f"part-{len(list(dataset_dir.iterdir())):03}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(table, dataset_dir / ".draft")
        (dataset_dir / ".draft").rename(part_path)
    return str(data_dir)


def collect_rows(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_rows_with_shuffle_loss(df: DataFrame) -> Counter:
    """Collect half the partitions, invalidate the executor's shuffle output, and collect the rest.

    The combined result is correct only if every recomputed stage partitions rows deterministically.
    """
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = list(range(rdd.getNumPartitions()))
    before = sc.runJob(rdd, list, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after = sc.runJob(rdd, list, partitions[1::2])
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = map(
        tracker.getStageInfo,
        tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds,
    )
    assert (
        before
        and after
        and sum(bool(stage and stage.numCompletedTasks) for stage in stages) > 1
    )
    return Counter(map(tuple, before + after))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        cursor = conn.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, within floating-point tolerance."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = [tuple(row) for row in df.collect()]
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_row_sort_key)
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_row_sort_key
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> list:
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, value) for value in values]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
