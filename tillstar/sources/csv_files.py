"""Read and write CSV files with headers, using Spark's built-in source and a lossless dialect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.rows import select_and_rename
from tillstar.schemas import HEADER_NAMES, SALES_SCHEMA, rename_fields
from tillstar.sources.filesystem import Folder
from tillstar.sources.object_store import StoreSettings

# Escape quotes by doubling, treat backslashes literally, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so the file size determines the size of a read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, store: StoreSettings = StoreSettings(), gzip: bool = False
) -> None:
    """Overwrite ``path`` with CSV files with headers. Nulls and empty strings are written alike."""
    folder = Folder(df.sparkSession, path, store.hadoop_options())
    folder.require_only("", "part-*.csv", "part-*.csv.gz")
    (
        df.write.mode("overwrite")
        .options(
            **_CSV_OPTIONS, **store.hadoop_options(), maxRecordsPerFile=_ROWS_PER_FILE
        )
        .csv(path, emptyValue="", lineSep="\n", compression="gzip" if gzip else "none")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    store: StoreSettings = StoreSettings(),
    **options: str,
) -> DataFrame:
    """Read CSV files with headers.

    If ``schema`` is given, a header that does not match it is an error. Otherwise the schema is
    inferred, which takes an extra pass over the files.
    """
    reader = spark.read.options(**_CSV_OPTIONS, **store.hadoop_options(), **options)
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def write_sales_csv(
    sales: DataFrame,
    path: str,
    store: StoreSettings = StoreSettings(),
    gzip: bool = False,
) -> None:
    """Write sales as CSV with the standard header."""
    write_csv(select_and_rename(sales, HEADER_NAMES), path, store, gzip)


def read_sales_csv(
    spark: SparkSession, path: str, store: StoreSettings = StoreSettings()
) -> DataFrame:
    """Read the output of :func:`write_sales_csv`, including multiline fields."""
    schema = rename_fields(SALES_SCHEMA, HEADER_NAMES)
    sales = read_csv(
        spark, path, schema, store, multiLine="true", lineSep="\n", mode="FAILFAST"
    )
    return sales.toDF(*SALES_SCHEMA.names)
