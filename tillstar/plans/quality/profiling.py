"""Pre-load profiling of an extract: column statistics, order id gaps and data skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.bitsets import (
    WORD_SIZE,
    run_length,
    run_starts,
    word_bits,
    word_index,
)
from tillstar.functions.measures import coalesce_zero
from tillstar.operators.ordered import add_previous_row
from tillstar.operators.rows import filter_not_null
from tillstar.sources.datasets import read_dataset

# A frequent-items sketch of this size has a maximum error of about 0.02% of the row count.
_TRACKED_VALUES = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column, cast to string, in a single scan."""
    value = F.col("value")
    value_counts = (
        df.select(*[F.col(name).cast("string") for name in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    sort_key = F.struct((-F.col("count")).alias("rarity"), value)
    most_frequent = F.min(F.when(value.isNotNull(), sort_key))
    profiles = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("count"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    filled_counts = {
        name: coalesce_zero(name)
        for name in profiles.columns
        if name.endswith("_count")
    }
    return column_names.join(profiles, "column_name", "left").withColumns(filled_counts)


def find_sequence_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the ranges of integers missing between the minimum and maximum of ``column``."""
    bitset_words = (
        filter_not_null(df, column)
        .groupBy(word_index(column).alias("word"))
        .agg(word_bits(F.col(column)).alias("bits"))
    )
    bits, position = F.col("bits"), F.col("position")
    run_start = F.col("word") * WORD_SIZE + position
    runs = (
        bitset_words.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)))
        )
        .filter(F.getbit(run_starts(bits), position) == 1)
        .select(
            run_start.alias("first"),
            (run_start + (run_length(bits, position) - 1)).alias("last"),
        )
    )
    gap_start = F.col("previous.last") + 1
    gap_end = F.col("first") - 1
    return (
        add_previous_row(runs, ["last"])
        .filter(gap_start < F.col("first"))
        .select(
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("missing_count"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, using a fixed-size sketch.

    The threshold is lowered by 10% to avoid false negatives, so slightly rarer values may appear.
    """
    threshold = 0.9 * min_share
    if threshold * _TRACKED_VALUES < 20:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    max_items = F.lit(math.ceil(1 / threshold) + 1)
    top_k = F.call_function(
        "approx_top_k", F.col(column), max_items, F.lit(_TRACKED_VALUES)
    )
    return (
        filter_not_null(df, column)
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias(column, "count_estimate"), "total_rows")
        .filter(F.col("count_estimate") >= threshold * F.col("total_rows"))
    )


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null count, distinct count, maximum length and most frequent value."""
    return profile_columns(read_dataset(spark, data_dir, "raw_sales"))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing orders from gaps in the order id sequence."""
    return find_sequence_gaps(read_dataset(spark, data_dir, "raw_sales"), "order_id")


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of the extract and would skew a load."""
    return find_heavy_hitters(read_dataset(spark, data_dir, "raw_sales"), "product_id")
