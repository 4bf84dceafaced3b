"""Order-dependent calculations over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
data, process each partition separately, and carry one summary row across each partition boundary.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import coalesce_zero
from tillstar.scratch import checkpoint, spool

SortOrder = Sequence[Column | str]

_SLICE_COLUMNS = ["_group", "_range"]
_BLOCK_BITS = 10


class NumberedRows(NamedTuple):
    """A DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    size: int


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the row number limit both before and after the shuffle, so a group's task
    receives at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals in the given order, which must have no ties within a group.

    Each entry in ``totals`` adds two columns: ``<name>`` is the cumulative sum including the
    current row, and ``<name>_overall`` is the total for the row's group.
    """
    # Range boundaries are sampled, so checkpoint the partition ids before relying on them.
    # The group key is a struct because struct equality treats null fields as equal.
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    labelled_df = checkpoint(
        partitioned_df.withColumns(
            {"_group": group_key, "_range": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        labelled_df.groupBy(*_SLICE_COLUMNS)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *_SLICE_COLUMNS,
            *[
                coalesce_zero(F.sum(name).over(preceding_window)).alias(name)
                for name in totals
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy(*_SLICE_COLUMNS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        labelled_df.join(partition_offsets, _SLICE_COLUMNS)
        .withColumns(sums)
        .drop(*_SLICE_COLUMNS)
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> NumberedRows:
    """Add a global 1-based row number in the given order as ``output_col``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These ids are consecutive within a partition, so each partition only needs an offset.
    id_cols = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    labelled_df = spool(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        labelled_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_range")
    return NumberedRows(
        labelled_df.withColumn(output_col, F.col(output_col) + offset).drop("_range"),
        total_rows,
    )


def add_previous_row(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct of the sort columns of the preceding row in the same group.

    The window runs over fixed-size blocks, each overlapping the previous block by one row.
    """
    sort_cols = [*group_by, *order_by]
    row_number = F.col("_number")
    block_id = F.shiftright(row_number, _BLOCK_BITS)
    previous_row = F.lag(F.struct(*sort_cols)).over(
        Window.partitionBy("_block").orderBy(row_number)
    )
    same_group = [
        F.col(f"previous.{name}").eqNullSafe(F.col(name)) for name in group_by
    ]
    return (
        add_row_numbers(df, sort_cols, "_number")
        .rows.withColumn(
            "_block",
            F.explode(F.sequence(block_id, F.shiftright(row_number + 1, _BLOCK_BITS))),
        )
        .withColumn("previous", previous_row)
        .filter(F.col("_block") == block_id)
        .withColumn(
            "previous", F.when(reduce(and_, same_group, F.lit(True)), F.col("previous"))
        )
        .drop("_number", "_block")
    )


def compute_exact_quantiles(
    frequencies: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per group, as decimals.

    ``frequencies`` has one row per group and non-null value, with its frequency in ``count``.
    ``percentiles`` maps each output column name to its percentile.
    """
    cumulative_df = add_running_totals(
        frequencies, [value_col], {"_seen": F.col("count")}, group_by
    )

    def interpolate(percentile: int) -> Column:
        # Zero-based position in the sorted values, scaled by 100.
        position = (F.col("_seen_overall") - 1) * percentile
        lower = F.min(F.when(F.col("_seen") * 100 > position, F.col(value_col)))
        upper = F.min(F.when((F.col("_seen") - 1) * 100 >= position, F.col(value_col)))
        fraction = F.max(position % 100).cast("decimal(2,0)") * F.lit(Decimal("0.01"))
        return lower + (upper - lower) * fraction

    return cumulative_df.groupBy(*group_by).agg(
        F.sum("count").alias("count"),
        *[
            interpolate(percentile).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
