"""Row-level transformations for sales data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_lines import (
    field_texts,
    split_fields,
    split_lines,
    typed_sales,
)
from tillstar.functions.dates import read_date
from tillstar.functions.measures import line_total
from tillstar.session import get_shuffle_partitions

_LINES_PER_BLOCK = 1000
_COPIES_PER_BLOCK = 10_000


def total_price(
    sales: DataFrame, price_col: str = "price", quantity_col: str = "quantity"
) -> DataFrame:
    """Add ``total_price``, computed as price times quantity."""
    return sales.withColumn("total_price", line_total(price_col, quantity_col))


def cast_order_date(sales: DataFrame, column: str = "order_date") -> DataFrame:
    """Parse ``column`` as a date, keeping rows with unparseable values and setting those to null."""
    return sales.withColumn(column, read_date(F.col(column)))


def enrich(sales: DataFrame) -> DataFrame:
    """Parse ``order_date`` and add ``total_price`` to raw sales."""
    return total_price(cast_order_date(sales))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_dated_sales(sales: DataFrame, *required_cols: str) -> DataFrame:
    """Parse ``order_date`` and keep the sales with a valid date and non-null ``required_cols``."""
    return filter_not_null(cast_order_date(sales), *required_cols, "order_date")


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping`` in order, renaming each to its mapped name."""
    return df.select(*[F.col(old).alias(new) for old, new in column_mapping.items()])


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (nulls last), or any ``n`` rows if it is unset."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(column) for column in order_by])
    return df.limit(n)


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    ``num_copies`` must be positive. Large counts are split into blocks spread across partitions.
    """
    block_size = F.lit(_COPIES_PER_BLOCK)
    start = F.col("_start")
    single_block_df = df.filter(num_copies <= block_size).withColumn("_start", F.lit(1))
    multi_block_df = df.filter(num_copies > block_size).withColumn(
        "_start", F.explode(F.sequence(F.lit(1), num_copies, block_size))
    )
    copy_index = F.explode(
        F.sequence(start, F.least(start + block_size - 1, num_copies))
    )
    repartitioned_df = multi_block_df.repartition(
        get_shuffle_partitions(df.sparkSession), *multi_block_df.columns
    )
    return (
        single_block_df.union(repartitioned_df)
        .withColumn(index_col, copy_index)
        .drop("_start")
    )


def explode_csv_lines(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``csv_text`` into rows of ``keep_cols``, ``line_no`` (1-based) and ``line``.

    Lines are repartitioned in blocks so that a very large file is not parsed by a single task.
    """
    lines = F.col("lines")
    starts = F.sequence(F.lit(1), F.size(lines), F.lit(_LINES_PER_BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(lines, start, _LINES_PER_BLOCK))
    line_no = F.col("block_no").cast("bigint") * _LINES_PER_BLOCK + F.col("offset") + 1
    return (
        files.select(*keep_cols, split_lines(F.col("csv_text")).alias("lines"))
        .select(*keep_cols, F.posexplode(blocks).alias("block_no", "block"))
        .repartition(get_shuffle_partitions(files.sparkSession), *keep_cols, "block_no")
        .select(*keep_cols, "block_no", F.posexplode("block").alias("offset", "line"))
        .select(*keep_cols, line_no.alias("line_no"), "line")
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split each CSV ``line`` into a ``fields`` array and add the nine sales columns as strings."""
    fields_df = lines.withColumn("fields", split_fields(F.col("line")))
    return fields_df.select("*", *field_texts(F.col("fields")))


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace each CSV ``line`` with the nine typed sales columns.

    Missing, empty and unparseable fields become null, and extra fields are dropped.
    """
    return split_records(lines).withColumns(typed_sales()).drop("line", "fields")
