"""Inspect uploaded files: infer column types, quarantine invalid lines and diff re-uploads."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_lines
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import add_previous_row
from tillstar.operators.rows import explode_csv_lines, filter_not_null, split_records
from tillstar.schemas import (
    BIGINT,
    FILE_KEY,
    HEADER_NAMES,
    SALES_SCHEMA,
    TEXT,
    struct_of,
)
from tillstar.scratch import checkpoint, new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.sources.quarantine import ValidationResult, write_with_quarantine

# Numeric types come first, in widening order: each can hold the values of those before it.
_TYPES = ("int", "bigint", "double", "date", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _STRING = range(len(_TYPES))

_LINE_ID_SCHEMA = struct_of(upload_id=BIGINT, line_no=BIGINT)
VALID_RECORDS_SCHEMA = struct_of(_LINE_ID_SCHEMA, SALES_SCHEMA)
QUARANTINED_LINES_SCHEMA = struct_of(_LINE_ID_SCHEMA, reason=TEXT, line_text=TEXT)


def column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column of each file that has the standard header."""
    files = uploads.filter(csv_lines.has_standard_header(F.col("csv_text")))
    line = F.col("line")
    # Treat other lines as empty fields, so a file with no records still reports all its columns.
    is_parsable = csv_lines.is_record(line) & csv_lines.is_well_quoted(line)
    fields = F.when(is_parsable, csv_lines.split_fields(line)).otherwise(
        F.lit([""] * len(SALES_SCHEMA))
    )
    column_name = F.get(F.lit(list(HEADER_NAMES.values())), "position")
    return (
        explode_csv_lines(files, "upload_id")
        .select("upload_id", F.posexplode(fields).alias("position", "field"))
        .filter(F.col("position") < len(SALES_SCHEMA))
        .withColumn("text", csv_lines.field_text(F.col("field")))
        .withColumn("type", _infer_narrowest_type(F.col("text")))
        .groupBy("upload_id", column_name.alias("column_name"), "type")
        .agg(F.count("type").alias("values"))
        .groupBy("upload_id", "column_name")
        .agg(
            _resolve_common_type(F.min("type"), F.max("type")).alias("inferred_type"),
            F.sum("values").alias("value_count"),
        )
    )


def _infer_narrowest_type(text: Column) -> Column:
    number = text.try_cast("bigint")
    fits_int32 = number.between(-(2**31), 2**31 - 1)
    numeric_type = (
        F.when(fits_int32, _INT).when(number.isNotNull(), _BIGINT).otherwise(_DOUBLE)
    )
    is_date = (
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z") & text.try_cast("date").isNotNull()
    )
    return (
        F.when(text.rlike(csv_lines.WHOLE_NUMBER), numeric_type)
        .when(text.rlike(r"\A[+-]?\d+\.\d+\z"), _DOUBLE)
        .when(is_date, _DATE)
        .when(text.isNotNull(), _STRING)
    )


def _resolve_common_type(narrowest: Column, widest: Column) -> Column:
    common_type = F.when((widest <= _DOUBLE) | (narrowest == widest), widest).otherwise(
        _STRING
    )
    return F.get(F.lit(list(_TYPES)), common_type)


def validate_and_store_lines(uploads: DataFrame, root: str) -> ValidationResult:
    """Store the valid lines of all uploads as typed records and quarantine the rest with a reason.

    For a file without the standard header, only the first line is written to quarantine.
    """
    files = filter_not_null(uploads, "csv_text").withColumn(
        "accepted", csv_lines.has_standard_header(F.col("csv_text"))
    )
    line = F.col("line")
    has_valid_header = F.col("accepted")
    lines = explode_csv_lines(files, "upload_id", "accepted").filter(
        F.when(has_valid_header, csv_lines.is_record(line)).otherwise(
            F.col("line_no") == 1
        )
    )
    header_error = F.when(~has_valid_header, "bad_header")
    return store_records(
        split_records(lines), f"{root}/screened_lines", len(SALES_SCHEMA), header_error
    )


def store_records(
    records: DataFrame,
    output_dir: str,
    field_count: Column | int,
    upstream_error: Column | None = None,
) -> ValidationResult:
    """Cast and store valid records of ``field_count`` fields; quarantine the rest as raw lines."""
    typed_columns = csv_lines.typed_sales()
    line = F.col("line")
    numeric_columns = [field.name for field in SALES_SCHEMA if field.dataType != TEXT]
    cast_failed = reduce(
        or_,
        [
            F.col(name).isNotNull() & typed_columns[name].isNull()
            for name in numeric_columns
        ],
    )
    parse_error = (
        F.when(~csv_lines.is_well_quoted(line), "bad_quoting")
        .when(F.size("fields") != field_count, "field_count")
        .when(cast_failed, "bad_number")
    )
    reason = F.coalesce(F.lit(upstream_error), parse_error)
    validated = records.withColumns(
        {**typed_columns, "reason": reason, "line_text": line}
    )
    return write_with_quarantine(
        validated, "reason", output_dir, VALID_RECORDS_SCHEMA, QUARANTINED_LINES_SCHEMA
    )


def count_reupload_changes(uploads: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed lines in each re-upload, ignoring line order."""
    files = filter_not_null(uploads, "csv_text")
    order_by = ["uploaded_at", "upload_id"]
    history = add_previous_row(files.select(*FILE_KEY, *order_by), order_by, FILE_KEY)
    reuploads = checkpoint(
        filter_not_null(history, "previous").select(
            "upload_id",
            F.col("previous.upload_id").alias("previous_upload_id"),
            *FILE_KEY,
        )
    )
    versions = reuploads.select(
        F.col("upload_id").alias("reupload"),
        F.explode(F.array("upload_id", "previous_upload_id")).alias("upload_id"),
    )
    lines = explode_csv_lines(
        lookup_join(files, versions, "upload_id", "inner"), "reupload", "upload_id"
    )
    is_new = F.col("upload_id") == F.col("reupload")
    occurrences = (
        lines.filter(F.col("line") != "")
        .groupBy("reupload", "line")
        .agg(F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("now"))
    )
    unchanged_count = F.least("before", "now")
    changes = occurrences.groupBy(F.col("reupload").alias("upload_id")).agg(
        F.sum(unchanged_count).alias("lines_kept"),
        F.sum(F.col("now") - unchanged_count).alias("lines_added"),
        F.sum(F.col("before") - unchanged_count).alias("lines_removed"),
    )
    return reuploads.join(changes, "upload_id", "left").fillna(0, changes.columns[1:])


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of uploaded files to reveal schema drift."""
    return column_types(read_dataset(spark, data_dir, "csv_uploads"))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the uploaded files into typed records and quarantined lines, and return the latter."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return validate_and_store_lines(
        uploads, target or new_scratch_path(spark, "warehouse")
    ).quarantined


def diff_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line change counts between each re-upload and the file it replaced."""
    return count_reupload_changes(read_dataset(spark, data_dir, "csv_uploads"))
