"""Recover orders from files rejected at load time for a reordered or missing header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_lines
from tillstar.operators.rows import explode_csv_lines
from tillstar.plans.ingest.inspection import store_records
from tillstar.plans.ingest.landing import latest_uploads
from tillstar.schemas import HEADER_NAMES, SALES_SCHEMA, STANDARD_HEADER
from tillstar.scratch import new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.sources.quarantine import ValidationResult


def recover_orders(uploads: DataFrame, root: str) -> ValidationResult:
    """Reparse files whose latest upload was rejected; store valid records and quarantine the rest.

    If the first line contains each standard column name exactly once, in any order or case, it
    defines the column positions. Otherwise the file is read as headerless, in standard order.
    """
    rejected = latest_uploads(uploads).filter(
        ~csv_lines.has_standard_header(F.col("csv_text"))
    )
    line = F.col("line")
    sales_columns = [
        csv_lines.field_text(F.try_element_at("fields", F.col("places")[index])).alias(
            name
        )
        for index, name in enumerate(SALES_SCHEMA.names)
    ]
    records = (
        explode_csv_lines(
            _add_column_layout(rejected), "upload_id", "header", "width", "places"
        )
        .filter(csv_lines.is_record(line) & (line != F.col("header")))
        .withColumn("fields", csv_lines.split_fields(line))
        .select("*", *sales_columns)
    )
    return store_records(records, f"{root}/recovered_sales", F.col("width"))


def _add_column_layout(files: DataFrame) -> DataFrame:
    """Add the ``header``, field count (``width``) and standard column positions (``places``)."""
    first_line = csv_lines.first_line(F.col("csv_text"))
    header_names = F.transform(
        csv_lines.split_fields(F.col("header")),
        lambda field: F.lower(csv_lines.field_text(field)),
    )
    expected = [name.lower() for name in HEADER_NAMES.values()]
    matched = F.sort_array(F.filter(header_names, lambda name: name.isin(expected)))
    header = F.when(matched == F.lit(sorted(expected)), F.col("header")).otherwise(
        STANDARD_HEADER
    )
    positions = F.array(
        *[F.array_position("names", name).cast("int") for name in expected]
    )
    return (
        files.withColumn("header", first_line)
        .withColumn("header", header)
        .withColumn("names", header_names)
        .withColumns({"width": F.size("names"), "places": positions})
    )


def recover_rejected_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recover the orders of uploaded files with a reordered or missing header, and return them."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return recover_orders(
        uploads, target or new_scratch_path(spark, "warehouse")
    ).accepted
