"""Join a large DataFrame to a smaller lookup table when table size and key skew are unknown."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillstar.functions.bitsets import (
    duplicate_bits,
    word_bits,
    word_contains,
    word_index,
)
from tillstar.scratch import checkpoint
from tillstar.session import get_shuffle_partitions, estimate_partition_count

# Keys with at least this share of the rows are salted, so there are at most 1 / share hot keys.
# Milder skew is left to adaptive query execution.
HOT_KEY_SHARE = 0.01

# A stream cannot be scanned for hot keys up front, so every key gets this many salts.
STREAM_SALTS = 16
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 8

# Spark compares its broadcast threshold to compressed file sizes, and data is about this many times
# larger in memory. Scale the threshold by the same factor when comparing in-memory sizes.
_IN_MEMORY_FACTOR = 10
# A single task can build a hash table up to this size, avoiding a sort-merge join.
_HASH_JOIN_BYTES = 256 << 20

_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

# Approximate shuffle size of a joined row. Spark's advisory partition size refers to shuffle bytes.
_SHUFFLED_ROW_BYTES = 48
# More groups per task reduce lookup table replication, but split each group into smaller pieces.
_GROUPS_PER_BAND = 4
_TASK_COLUMN = "_task"
_NULL_GROUP = -(2**63)


class PartitionSpec(NamedTuple):
    """Output partitioning for a lookup join.

    Rows with the same integer ``group`` are colocated in balanced partitions, and large groups are
    split. ``matches`` is the estimated number of output rows per input row.
    """

    group: Column
    matches: float = 1


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` without concentrating a hot key in a single task.

    ``lookup_df`` is broadcast if it is small enough, based on
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, with hot keys
    salted across all partitions and the matching rows of ``lookup_df`` replicated to each.
    Choosing a strategy may take an extra scan of either side, so checkpoint expensive inputs.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. With ``null_safe``, null matches null.
    ``gathering`` sets the output partitioning, using one shuffle of ``df`` to join and partition.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    size_bytes = _estimate_memory_size(lookup_df)
    if size_bytes <= _get_broadcast_threshold(lookup_df):
        if gathering and gathering.matches > 1:
            return _join(
                _rebalance_by_group(df, gathering),
                F.broadcast(lookup_df),
                keys,
                how,
                null_safe,
            )
        joined_df = _join(df, F.broadcast(lookup_df), keys, how, null_safe)
        return _rebalance_by_group(joined_df, gathering) if gathering else joined_df
    if gathering:
        df, lookup_df = _copartition_by_group(df, lookup_df, keys, null_safe, gathering)
        return _join(
            df, lookup_df.hint("merge"), [*keys, _TASK_COLUMN], how, null_safe
        ).drop(_TASK_COLUMN)
    df, lookup_df = _salt_hot_keys(df, lookup_df, keys)
    # Without a hint, Spark could still broadcast a table that is small only on disk.
    lookup_df = lookup_df.hint(
        "shuffle_hash" if size_bytes <= _HASH_JOIN_BYTES else "merge"
    )
    return _join(df, lookup_df, [*keys, "_salt"], how, null_safe).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for :func:`lookup_join` to broadcast."""
    return _estimate_memory_size(df) <= _get_broadcast_threshold(df)


def anti_join_ids(df: DataFrame, known_ids: DataFrame, column: str) -> DataFrame:
    """Return the rows whose integer ``column`` has no match in ``known_ids``.

    The known ids are first packed into 64-bit bitset words. For sequential ids, this makes the
    lookup table up to 64 times smaller.
    """
    return _filter_by_ids(df, known_ids, column, keep_known=False)


def semi_join_ids(df: DataFrame, known_ids: DataFrame, column: str) -> DataFrame:
    """Return the rows with a match in ``known_ids``, the complement of :func:`anti_join_ids`."""
    return _filter_by_ids(df, known_ids, column, keep_known=True)


def find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return all rows whose integer ``column`` is null or duplicated, allowing false positives.

    Duplicates are detected in bitsets of ids, which avoids grouping the full rows.
    """
    id_col, bits = F.col(column), F.col("_bits")
    word = word_index(id_col).alias("_word")
    bitsets = checkpoint(
        df.groupBy(word).agg(duplicate_bits(id_col).alias("_bits")).filter(bits != 0)
    )
    return (
        lookup_join(df.select("*", word), bitsets, "_word")
        .filter(id_col.isNull() | word_contains(bits, id_col))
        .drop("_word", "_bits")
    )


def _filter_by_ids(
    df: DataFrame, known_ids: DataFrame, column: str, keep_known: bool
) -> DataFrame:
    id_col = F.col(column)
    word = word_index(id_col).alias("_word")
    bitsets = checkpoint(known_ids.groupBy(word).agg(word_bits(id_col).alias("_bits")))
    return (
        lookup_join(df.select("*", word), bitsets, "_word")
        .filter(word_contains(F.col("_bits"), id_col) == keep_known)
        .drop("_word", "_bits")
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return conf.autoBroadcastJoinThreshold() * _IN_MEMORY_FACTOR


def _estimate_memory_size(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes.

    Scans the data unless all columns are fixed-width and Spark's estimate is already small. That
    estimate is far too high after a filter or join, and far too low for repetitive strings.
    """
    var_width_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    if not var_width_cols:
        estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        if estimate * _IN_MEMORY_FACTOR <= _get_broadcast_threshold(df):
            return estimate * _IN_MEMORY_FACTOR
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    for name in var_width_cols:
        row_bytes += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _rebalance_by_group(df: DataFrame, gathering: PartitionSpec) -> DataFrame:
    return (
        df.withColumn("_group", gathering.group)
        .hint("rebalance", "_group")
        .drop("_group")
    )


def _copartition_by_group(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    null_safe: bool,
    gathering: PartitionSpec,
) -> tuple[DataFrame, DataFrame]:
    """Partition ``df`` by group and replicate lookup rows to the partitions that need them.

    Adjacent groups form bands, which are concatenated and split into equal partitions. A row's
    position in its band is a hash of its join key, so few partitions need that key. Rows with a
    hot key are hashed on all columns instead.
    """
    group = F.coalesce(gathering.group.cast("bigint"), F.lit(_NULL_GROUP))
    group_sizes = dict(sorted(df.groupBy(group).count().collect())) or {_NULL_GROUP: 1}
    counts = list(group_sizes.values())
    total_rows = sum(group_sizes.values())
    start_indices = range(0, len(counts), _GROUPS_PER_BAND)
    band_sizes = [
        sum(counts[start : start + _GROUPS_PER_BAND]) for start in start_indices
    ]
    num_partitions = estimate_partition_count(
        df.sparkSession, total_rows * gathering.matches * _SHUFFLED_ROW_BYTES
    )
    band = (
        (F.array_position(_bigint_array_literal(group_sizes), group) - 1)
        / _GROUPS_PER_BAND
    ).cast("int")
    band_offset = F.get(
        _bigint_array_literal(accumulate(band_sizes, initial=0)), "_band"
    )
    band_size = F.get(_bigint_array_literal(band_sizes), "_band")
    is_hot, _ = _find_hot_keys(df, keys)
    position = band_offset + F.pmod(
        F.xxhash64(*keys, F.when(is_hot, F.xxhash64(*df.columns))), band_size
    )
    partition_id = F.floor(position * num_partitions / total_rows).cast("int")
    df = df.withColumn("_band", band).withColumn(
        _TASK_COLUMN, F.coalesce(partition_id, F.lit(0))
    )
    required_keys = df.select(*keys, _TASK_COLUMN).distinct()
    replicated_df = _join(
        required_keys, lookup_df.hint("merge"), keys, "inner", null_safe
    )
    # With a single partition, Spark would reshuffle if its size estimate for either side is large.
    output_partitions = max(num_partitions, 2)
    return df.drop("_band").repartitionById(
        output_partitions, _TASK_COLUMN
    ), replicated_df.repartitionById(output_partitions, _TASK_COLUMN)


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    if df.isStreaming:
        num_salts, is_hot = STREAM_SALTS, F.lit(True)
        salt_source = F.xxhash64(*df.columns)
    else:
        is_hot, input_partitions = _find_hot_keys(df, keys)
        num_salts = min(
            input_partitions,
            _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        )
        # Salting by input partition id spreads even identical rows and, unlike a random salt,
        # is deterministic across task retries.
        salt_source = F.spark_partition_id()
    salt = F.when(is_hot, F.pmod(salt_source, F.lit(num_salts)).cast("int")).otherwise(
        0
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return df.withColumn("_salt", salt), lookup_df.withColumn(
        "_salt", F.explode(all_salts)
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> tuple[Column, int]:
    """Return a hot key predicate and the partition count, using a single-pass top-k sketch."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    max_hot_keys = round(1 / HOT_KEY_SHARE)
    sketch = F.call_function(
        "approx_top_k", "key", F.lit(max_hot_keys), F.lit(10 * max_hot_keys)
    )
    top_keys, total_rows, max_partition_id = (
        df.select(key_hash.alias("key"), F.spark_partition_id().alias("partition"))
        .agg(sketch, F.count("*"), F.max("partition"))
        .first()
    )
    hot_keys = [key for key, count in top_keys if count >= HOT_KEY_SHARE * total_rows]
    return key_hash.isin(hot_keys), (max_partition_id or 0) + 1


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    # Spark only recognises that both sides are co-partitioned by task with a plain equality.
    null_safe_keys = set(keys) - {_TASK_COLUMN} if null_safe else set()
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if key in null_safe_keys
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
