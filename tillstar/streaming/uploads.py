"""Streaming ingestion of CSV uploads. A re-uploaded file replaces its previous version's rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_lines import has_standard_header, is_record
from tillstar.functions.measures import sales_measures
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import (
    explode_csv_lines,
    parse_records,
    filter_not_null,
    total_price,
)
from tillstar.plans.ingest.landing import latest_uploads
from tillstar.schemas import (
    BIGINT,
    FILE_KEY,
    BOOLEAN,
    TIMESTAMP_NTZ,
    SALES_SCHEMA,
    TEXT,
    struct_of,
)
from tillstar.scratch import checkpoint, new_scratch_path
from tillstar.sources.tables import DateLayout, Table
from tillstar.streaming.runner import Pace, apply_batches

_UPLOAD_METADATA_SCHEMA = struct_of(
    bucket_name=TEXT, object_key=TEXT, upload_id=BIGINT, uploaded_at=TIMESTAMP_NTZ
)
LOADED_FILES_SCHEMA = struct_of(_UPLOAD_METADATA_SCHEMA, accepted=BOOLEAN)
UPLOADED_SALES_SCHEMA = struct_of(_UPLOAD_METADATA_SCHEMA, SALES_SCHEMA)


def load_uploads(uploads_df: DataFrame, files_table: Table, sales_table: Table) -> None:
    """Load the uploads that are newer than the version recorded for their key in ``files_table``.

    A file is recorded only after its sales are written, so a retry completes an interrupted batch.
    """
    version = F.struct("uploaded_at", "upload_id")
    loaded_df = files_table.read().select(*FILE_KEY, version.alias("loaded"))
    new_uploads_df = checkpoint(
        lookup_join(latest_uploads(uploads_df), loaded_df, FILE_KEY)
        .filter(F.col("loaded").isNull() | (version > F.col("loaded")))
        .select(*_UPLOAD_METADATA_SCHEMA.names, "csv_text", "loaded")
        .withColumn("accepted", has_standard_header(F.col("csv_text")))
    )
    lines_df = explode_csv_lines(
        new_uploads_df.filter("accepted"), *_UPLOAD_METADATA_SCHEMA.names
    )
    # Sales are partitioned by upload time, so including it in the merge key enables partition pruning.
    replaced_keys_df = filter_not_null(new_uploads_df, "loaded").select(
        "loaded.upload_id", "loaded.uploaded_at"
    )
    merge_keys_df = replaced_keys_df.union(
        new_uploads_df.select(*replaced_keys_df.columns)
    )
    sales_table.merge(
        merge_keys_df, parse_records(lines_df.filter(is_record(F.col("line"))))
    )
    files_table.merge(replaced_keys_df, new_uploads_df)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of parsed sales from each file's latest upload, and return totals per file."""
    root = target or new_scratch_path(spark, "uploads")
    files_table = Table(
        spark,
        root,
        "loaded_files",
        LOADED_FILES_SCHEMA,
        DateLayout("uploaded_at", "year"),
    )
    sales_table = Table(
        spark, root, "uploaded_sales", UPLOADED_SALES_SCHEMA, DateLayout("uploaded_at")
    )
    files_table.recover()
    sales_table.recover()
    uploads_df = filter_not_null(pace.read(spark, data_dir, "csv_uploads"), "csv_text")
    apply_batches(
        uploads_df,
        lambda batch_df: load_uploads(batch_df, files_table, sales_table),
        root,
        sales_table.name,
        pace,
    )
    totals_df = (
        total_price(sales_table.read()).groupBy("upload_id").agg(*sales_measures())
    )
    return (
        files_table.read()
        .join(totals_df, "upload_id", "left")
        .select(*FILE_KEY, "upload_id", "accepted", *totals_df.columns[1:])
        .fillna(0, "sale_count")
    )
