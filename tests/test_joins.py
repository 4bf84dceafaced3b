import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_query_plan,
    collect_rows,
    settings,
    count_shuffles_with_column,
)
from tillstar.operators import fanout
from tillstar.operators.joins import (
    PartitionSpec,
    semi_join_ids,
    lookup_join,
    anti_join_ids,
)
from tillstar.session import get_shuffle_partitions


def create_skewed_df(spark, partitions):
    """Create a DataFrame where a third of the rows share one hot key and a third have null keys."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id"))
    return spark.range(3000, numPartitions=partitions).select(key.alias("key"))


@pytest.fixture
def skewed(spark):
    return create_skewed_df(spark, partitions=8)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key int, v string"
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected = skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_rows(
        lookup_join(skewed, lookup_df, "key", how, null_safe=null_safe)
    ) == collect_rows(expected)


def test_hot_and_null_keys_are_distributed_across_all_partitions(spark, as_if_large):
    """Hot keys are salted by input partition; a large input has many partitions per shuffle task."""
    lookup_df = spark.range(3000).toDF("key").withColumn("v", F.lit(1))
    joined = lookup_join(create_skewed_df(spark, partitions=64), lookup_df, "key")
    partition_counts = joined.groupBy("key", F.spark_partition_id()).count().collect()
    for key, count in ((7, 1001), (None, 1000)):
        sizes = [size for row_key, _, size in partition_counts if row_key == key]
        assert len(sizes) == get_shuffle_partitions(spark)
        assert sum(sizes) == count and max(sizes) < 2 * count / len(sizes)


def test_broadcasts_lookup_table_only_below_threshold(spark, skewed):
    lookup_df = spark.range(100_000).select(
        F.col("id").alias("key"), F.lit("v").alias("v")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" not in get_query_plan(lookup_join(skewed, lookup_df, "key"))
        assert "Broadcast" in get_query_plan(
            lookup_join(skewed, lookup_df.filter("key < 10"), "key")
        )


def test_rejects_join_type_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("name_length", [2_000, 20_000])
def test_does_not_broadcast_table_with_large_uncompressed_size(
    spark, skewed, tmp_path, name_length
):
    names = spark.range(20_000).select(
        F.col("id").alias("key"), F.repeat(F.lit("n"), name_length)
    )
    names.toDF("key", "name").write.parquet(str(tmp_path / "names"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1 << 20
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined = lookup_join(skewed, spark.read.parquet(str(tmp_path / "names")), "key")
        joined.collect()
        assert "Broadcast" not in get_query_plan(joined)


def test_semi_and_anti_joins_split_rows_by_known_ids(spark, as_if_large):
    ids = [-65, -1, 0, 0, 63, 64, 2**40, None]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    known_ids = spark.createDataFrame(
        [(n,) for n in (-1, 0, 64, 64, 7, None)], "id bigint"
    )
    assert sorted(row.id for row in semi_join_ids(df, known_ids, "id").collect()) == [
        -1,
        0,
        0,
        64,
    ]
    assert {row.id for row in anti_join_ids(df, known_ids, "id").collect()} == {
        -65,
        63,
        2**40,
        None,
    }


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_partitioned_lookup_matches_default_lookup(
    spark, as_if_large, skewed, how, null_safe
):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key int, v string"
    )
    partition_spec = PartitionSpec(F.col("key") % 5, matches=100)
    joined = lookup_join(
        skewed, lookup_df, "key", how, null_safe=null_safe, gathering=partition_spec
    )
    assert collect_rows(joined) == collect_rows(
        lookup_join(skewed, lookup_df, "key", how, null_safe=null_safe)
    )


def test_partitioned_lookup_splits_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(100_000).withColumn("key", (F.col("id") > 9).cast("bigint"))
    joined = lookup_join(
        df, spark.range(2).toDF("key"), "key", gathering=PartitionSpec(F.col("key"))
    )
    assert count_shuffles_with_column(joined, "id") == 1
    partition_counts = joined.groupBy("key", F.spark_partition_id()).count().collect()
    assert [size for key, _, size in partition_counts if key == 0] == [10]
    assert max(size for *_, size in partition_counts) < 60_000


def test_fanout_lookup_matches_lookup_join_across_batch_boundaries(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(fanout, "_BUFFER_BYTES", 5000)
    key_lists = [[1, 2, 3], [1, 2, 4], [1, 2], [3, 2, 1], [None], [1, 1, None, 9]]
    texts = [None, "", "a", "A"]
    rows = [
        (n // 3 or None, key, texts[n % 7 % 4])
        for n in range(600)
        for key in key_lists[n % 6]
    ]
    df = spark.createDataFrame(rows, "id long, key long, text string").coalesce(2)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (3, "d")], "key long, v string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        joined = fanout.fanned_out_lookup(df, lookup_df, "key")
    assert collect_rows(joined) == collect_rows(lookup_join(df, lookup_df, "key"))
