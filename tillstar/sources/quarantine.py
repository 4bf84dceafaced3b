"""Quarantine invalid rows so that they are never silently dropped."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.rows import filter_not_null
from tillstar.sources.filesystem import Folder
from tillstar.sources.tables import Table


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows, as read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame,
    reason_col: str,
    target: str,
    accepted_schema: StructType,
    quarantined_schema: StructType,
) -> ValidationResult:
    """Overwrite ``target`` with the partitions ``verdict=accepted`` and ``verdict=quarantined``.

    A row is quarantined if ``reason_col`` is not null. Both partitions are written in one pass and
    one commit, so each also stores the other's columns as nulls, which take negligible space.
    """
    spark = df.sparkSession
    folder = Folder(spark, target)
    folder.require_only("", "verdict=*")
    is_invalid = F.col(reason_col).isNotNull()
    shared_columns = [
        name for name in accepted_schema.names if name in quarantined_schema.names
    ]
    exclusive_columns = [
        F.when(condition, F.col(name)).alias(name)
        for schema, condition in (
            (accepted_schema, ~is_invalid),
            (quarantined_schema, is_invalid),
        )
        for name in schema.names
        if name not in shared_columns
    ]
    verdict = F.when(is_invalid, "quarantined").otherwise("accepted")
    writer = df.select(
        *shared_columns, *exclusive_columns, verdict.alias("verdict")
    ).write.partitionBy("verdict")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)

    def read_partition(name: str, schema: StructType) -> DataFrame:
        # Spark does not create a directory for a partition with no rows.
        folder.make_folder(f"verdict={name}")
        return spark.read.schema(schema).parquet(f"{target}/verdict={name}")

    return ValidationResult(
        read_partition("accepted", accepted_schema),
        read_partition("quarantined", quarantined_schema),
    )


def quarantine_missing_order_ids(sales: DataFrame, root: str) -> DataFrame:
    """Quarantine sales with a null order id in a table under ``root`` and return the rest."""
    quarantine_table = Table(
        sales.sparkSession, root, "sales_without_order_id", sales.schema
    )
    quarantine_table.replace(sales.filter(F.col("order_id").isNull()))
    return filter_not_null(sales, "order_id")
