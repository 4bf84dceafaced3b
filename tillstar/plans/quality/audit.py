"""Integrity checks for the loaded star schema, whose tables do not enforce constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import line_total, coalesce_zero
from tillstar.operators.dimensions import star_join
from tillstar.operators.joins import lookup_join, find_duplicate_candidates
from tillstar.operators.rows import enrich, filter_not_null
from tillstar.schemas import FACTS_SCHEMA, PRICE
from tillstar.scratch import checkpoint, spool
from tillstar.sources.datasets import read_dataset


def count_star_violations(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count violations of seven integrity checks on keys, dates, duplicates and totals."""
    key = F.col("product_key")
    price = F.col("price").cast(PRICE)

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col(column))))

    fact_counts = spool(_count_by_implied_price(facts))
    dimension = products.withColumn("listed", F.lit(True))
    fact_violations = star_join(
        fact_counts, dimension, "product_key", ["price", "listed"]
    ).agg(
        sum_if("facts", key.isNull()).alias("null_key"),
        sum_if("facts", key.isNotNull() & F.col("listed").isNull()).alias("orphan_key"),
        coalesce_zero(F.sum("undated")).alias("null_date"),
        sum_if("priced", price.isNotNull() & ~price.eqNullSafe(fact_counts.paid)).alias(
            "total_mismatch"
        ),
    )
    unused_versions = products.join(
        fact_counts.select(key).distinct(), "product_key", "anti"
    )
    duplicate_counts = (
        find_duplicate_candidates(facts, "order_id").groupBy(*facts.columns).count()
    )
    order_stats = duplicate_counts.groupBy("order_id").agg(
        F.sum(F.col("count") - 1).alias("repeats"),
        (F.col("order_id").isNotNull() & (F.min(key) != F.max(key))).alias(
            "several_keys"
        ),
    )
    violation_counts = [
        fact_violations,
        unused_versions.agg(F.count("*").alias("unused_version")),
        order_stats.agg(
            coalesce_zero(F.sum("repeats")).alias("repeated_fact"),
            F.count_if("several_keys").alias("fanned_out_order"),
        ),
    ]
    check_results = [
        df.unpivot([], df.columns, "check_name", "violations")
        for df in violation_counts
    ]
    return reduce(DataFrame.union, check_results).withColumn(
        "passed", F.col("violations") == 0
    )


def _count_by_implied_price(facts: DataFrame) -> DataFrame:
    """Count facts by product key and implied unit price (null if no price gives the exact total).

    ``priced`` counts the facts whose price can be validated. It excludes those with zero quantity
    and a zero total, which match any price.
    """
    quantity = F.col("quantity")
    total = F.col("total_price")
    is_priced = (
        quantity.isNotNull() & total.isNotNull() & ((quantity != 0) | (total != 0))
    )
    return (
        facts.withColumn("paid", F.try_divide(total, quantity).try_cast(PRICE))
        .groupBy(
            "product_key",
            F.when(line_total("paid") == total, F.col("paid")).alias("paid"),
        )
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("order_date").isNull()).alias("undated"),
            F.count_if(is_priced).alias("priced"),
        )
    )


def find_conflicting_orders(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Return orders that appear in both raw ``sales`` and ``facts`` with different values.

    ``differences`` lists the columns in which the order has a value found on only one side.
    """
    compare_columns = [
        name for name in FACTS_SCHEMA.names if name not in ("order_id", "product_key")
    ]
    order_ids = [
        filter_not_null(df, "order_id").select("order_id").distinct()
        for df in (sales, facts)
    ]
    common_ids = checkpoint(order_ids[0].join(order_ids[1], "order_id", "semi"))
    projection = ["order_id", *[F.col(name).cast("string") for name in compare_columns]]
    tagged_inputs = [
        lookup_join(df, common_ids, "order_id", "semi").select(
            *projection, F.lit(is_stored).alias("stored")
        )
        for df, is_stored in ((enrich(sales), False), (facts, True))
    ]
    return (
        reduce(DataFrame.union, tagged_inputs)
        .unpivot(["order_id", "stored"], compare_columns, "column", "value")
        .groupBy("order_id", "column", "value")
        .agg((F.min("stored") == F.max("stored")).alias("one_sided"))
        .filter("one_sided")
        .groupBy("order_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("column")), ",").alias(
                "differences"
            )
        )
    )


def overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that an append load skips as already loaded even though their values differ."""
    sales = read_dataset(spark, data_dir, "raw_sales")
    return find_conflicting_orders(sales, read_dataset(spark, data_dir, "stored_facts"))


def audit_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema for invalid keys, duplicate facts and mismatched totals."""
    facts = read_dataset(spark, data_dir, "stored_facts")
    return count_star_violations(
        facts, read_dataset(spark, data_dir, "stored_products")
    )
