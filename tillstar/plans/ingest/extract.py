"""Preview, enrich and export a parsed order extract."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.rows import enrich, preview
from tillstar.schemas import SALES_SCHEMA
from tillstar.scratch import new_scratch_path
from tillstar.sources.csv_files import read_sales_csv, write_sales_csv
from tillstar.sources.datasets import read_dataset


def preview_sales(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` orders, sorted by all columns for a deterministic result."""
    return preview(
        read_dataset(spark, data_dir, "raw_sales"), count, SALES_SCHEMA.names
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's date and add its total price."""
    return enrich(read_dataset(spark, data_dir, "raw_sales"))


def export_sales_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the extract as CSV and read it back. Lossless, except empty strings become null."""
    target = target or new_scratch_path(spark, "exported-sales")
    write_sales_csv(read_dataset(spark, data_dir, "raw_sales"), target)
    return read_sales_csv(spark, target)
