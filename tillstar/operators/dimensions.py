"""Build dimension tables from flat tables and join facts to them."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import content_key, row_hash
from tillstar.operators.fanout import fanned_out_lookup
from tillstar.operators.joins import PartitionSpec, is_broadcastable, lookup_join
from tillstar.scratch import checkpoint, checkpoint_with_metrics


class KeyCollisionError(ValueError):
    """Two members of a dimension have the same surrogate key. ``members`` holds all members."""

    def __init__(self, message: str, members: DataFrame):
        super().__init__(message)
        self.members = members


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*columns).distinct()


def add_surrogate_key(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Add a deterministic surrogate key derived only from the values of ``columns``."""
    return df.withColumn(key, content_key(*map(F.col, columns)))


def require_unique_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Checkpoint and return ``dimension``, raising ``KeyCollisionError`` on a duplicate key."""
    dimension = checkpoint(dimension)
    collision = _find_duplicate_keys(dimension, key).first()
    if collision is not None:
        message = f"{key} {collision[key]} stands for more than one member"
        raise KeyCollisionError(message, dimension.drop(key))
    return dimension


def assign_unused_keys(
    members: DataFrame,
    columns: Sequence[str],
    key: str,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Assign new members unique surrogate keys that are not in ``existing_keys``.

    Each member starts with its content key and is rehashed with a salt until it no longer collides.
    """
    keyed_df = add_surrogate_key(members, columns, key)
    for attempt in itertools.count(1):
        keyed_df = checkpoint(keyed_df)
        collisions = _find_duplicate_keys(keyed_df, key)
        if existing_keys is not None:
            collisions = collisions.union(
                lookup_join(
                    existing_keys.select(key), keyed_df.select(key), key, "semi"
                )
            )
        collisions, metrics = checkpoint_with_metrics(collisions, count=F.count("*"))
        if not metrics["count"]:
            break
        salted_key = content_key(*map(F.col, columns), F.lit(attempt))
        keyed_df = lookup_join(
            keyed_df, collisions.distinct().withColumn("_clash", F.lit(True)), key
        ).select(
            *members.columns,
            F.when(F.col("_clash"), salted_key).otherwise(F.col(key)).alias(key),
        )
    return keyed_df


def deduplicate_members(
    dimension: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Deduplicate members, keeping the smallest key, so that lookups cannot duplicate rows."""
    return dimension.groupBy(*columns).agg(F.min(key).alias(key))


def lookup_dimension_keys(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    key: str,
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dimension`` by the ``on`` columns to add each matching member's key.

    The first join column identifies the member and never matches on null. The others use null-safe
    equality. Unmatched rows are kept with a null key.
    """
    valid_members = dimension.filter(F.col(on[0]).isNotNull()).select(*on, key)
    return lookup_join(df, valid_members, on, null_safe=True, gathering=gathering)


def lookup_member_keys(
    df: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    key: str,
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Run :func:`lookup_dimension_keys` against distinct ``members`` that cover every row.

    If the members have no hash collisions, joining on the hash is equivalent to joining on the
    ``on`` columns and avoids shuffling their text.
    """
    if df.select(*on).dtypes == members.select(*on).dtypes and not is_broadcastable(
        members
    ):
        member_hash = F.when(F.col(on[0]).isNotNull(), row_hash(*on)).alias("_member")
        hashed_members = members.select(member_hash, key).dropna(subset="_member")
        if _find_duplicate_keys(hashed_members, "_member").isEmpty():
            keyed_df = lookup_dimension_keys(
                df.select("*", member_hash), hashed_members, ["_member"], key, gathering
            )
            return keyed_df.drop("_member")
    return lookup_dimension_keys(df, members, on, key, gathering)


def star_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    *,
    fanned_out: bool = False,
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Join dimension ``attributes`` to ``facts`` on ``key``. Unmatched facts get nulls.

    ``fanned_out`` hints that adjacent fact rows often differ only in their key.
    """
    members = dimension.select(key, *attributes)
    if fanned_out and not gathering:
        return fanned_out_lookup(facts, members, key)
    return lookup_join(facts, members, key, gathering=gathering)


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)
