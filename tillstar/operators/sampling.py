"""Scan-based stratified sampling with an exact sample size per stratum.

Each row gets a pseudorandom sort key, and the rows with the lowest keys in each stratum are
selected. The cutoff is known in advance to within a narrow interval, so only the rows in that
interval (the waitlist) are ranked (Meng, "Scalable simple random sampling and stratified
sampling", 2013).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_with_metrics, spool


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    sample_size: Callable[[Column], Column],
    seed: int,
    id_col: str,
    stratum_counts: DataFrame | None = None,
    deviations: float = 6.0,
) -> DataFrame:
    """Sample ``sample_size(n)`` rows without replacement from each stratum of n rows.

    A row's sort key is derived from ``seed`` and ``id_col``, which must be unique per row. Adds
    ``stratum_rows`` and ``sample_rows``. ``stratum_counts`` optionally provides precomputed row
    counts per stratum. The waitlist extends ``deviations`` standard deviations on each side of the
    expected cutoff, and is widened if it misses the actual cutoff.
    """
    if stratum_counts is None:
        stratum_counts = df.groupBy(stratum_col).count()
    stratum_counts = stratum_counts.toDF(stratum_col, "stratum_rows")
    stratum_size = F.col("stratum_rows")
    target_size = F.col("sample_rows")
    sort_key = F.col("_lot")
    quotas, quota_metrics = checkpoint_with_metrics(
        stratum_counts.withColumn(
            "sample_rows", F.least(sample_size(stratum_size), stratum_size)
        ).filter(target_size > 0),
        strata=F.count("*"),
    )
    # Scale the hash to the row's expected rank within its stratum.
    scaled_hash = (
        F.xxhash64(F.lit(seed).cast("bigint"), id_col) / 2.0**64 + 0.5
    ) * stratum_size
    keyed_df = lookup_join(df, quotas, stratum_col, "inner", null_safe=True).withColumn(
        "_lot", scaled_hash
    )
    while True:
        margin = deviations * (F.sqrt(target_size) + deviations)
        candidates = spool(keyed_df.filter(sort_key <= target_size + margin))
        is_accepted = sort_key < target_size - margin
        remaining_quotas, resolved_metrics = checkpoint_with_metrics(
            candidates.groupBy(stratum_col)
            .agg(F.max(target_size) - F.count_if(is_accepted), F.count_if(~is_accepted))
            .toDF(stratum_col, "_places", "_open")
            .filter(F.col("_places").between(0, F.col("_open"))),
            strata=F.count("*"),
        )
        if resolved_metrics == quota_metrics:
            break
        deviations *= 2
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(sort_key, id_col)
    )
    waitlist = lookup_join(
        candidates.filter(~is_accepted),
        remaining_quotas,
        stratum_col,
        "inner",
        null_safe=True,
    )
    selected_df = waitlist.withColumn("_place", rank).filter(
        F.col("_place") <= F.col("_places")
    )
    output_cols = [*df.columns, "stratum_rows", "sample_rows"]
    return (
        candidates.filter(is_accepted)
        .select(*output_cols)
        .union(selected_df.select(*output_cols))
    )
