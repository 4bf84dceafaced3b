"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_literal
from tillstar.functions.measures import coalesce_zero
from tillstar.scratch import checkpoint_with_metrics
from tillstar.session import get_shuffle_partitions


def fill_date_gaps(
    df: DataFrame, date_col: str, group_by: Sequence[str] = (), step: str = "day"
) -> DataFrame:
    """Add rows for missing days or months so that every group covers the global date range.

    ``df`` must have at most one row per group and date. Its other columns must be numeric, and are
    set to 0 in the added rows and wherever they were null.
    """
    df, date_range = checkpoint_with_metrics(
        df, first=F.min(date_col), last=F.max(date_col)
    )
    start_date = date_literal(date_range["first"])
    end_date = date_literal(date_range["last"])
    dates = F.explode(
        F.sequence(start_date, end_date, F.expr(f"INTERVAL 1 {step}"))
    ).alias(date_col)
    spark = df.sparkSession
    groups = spark.range(1)
    if group_by:
        # Repartition explicitly: the groups look small enough for one task until dates are exploded.
        groups = df.select(*group_by).distinct()
        groups = groups.repartition(get_shuffle_partitions(spark), *group_by)
    join_keys = [*group_by, date_col]
    filled_measures = {
        name: coalesce_zero(name) for name in df.columns if name not in join_keys
    }
    return (
        groups.select(*group_by, dates)
        .join(df, join_keys, "left")
        .withColumns(filled_measures)
    )
