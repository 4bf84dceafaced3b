"""Repairs for a star schema with non-deterministic keys or fan-out from a join on product id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import line_total, money_sum, coalesce_zero
from tillstar.operators.dimensions import (
    require_unique_keys,
    star_join,
    add_surrogate_key,
)
from tillstar.plans.warehouse.star import PRODUCT_KEY, Warehouse, dim_products
from tillstar.schemas import MONEY, VERSION_COLUMNS
from tillstar.scratch import spool
from tillstar.sources.datasets import read_dataset


def compute_fanout_by_product(sales: DataFrame) -> DataFrame:
    """Compute the per-product fan-out of a join on product id alone, without running the join."""
    version_totals = sales.groupBy(*VERSION_COLUMNS).agg(
        F.count("*").alias("sales"), F.sum(line_total()).alias("revenue")
    )
    product_totals = version_totals.groupBy("product_id").agg(
        F.sum("sales").alias("sale_count"),
        F.count("*").alias("version_count"),
        money_sum("revenue").alias("true_revenue"),
    )
    fanout_factor = F.when(
        F.col("product_id").isNotNull(), F.col("version_count")
    ).otherwise(1)
    return product_totals.withColumns(
        {
            "inflated_count": F.col("sale_count") * fanout_factor,
            "inflated_revenue": (F.col("true_revenue") * fanout_factor).cast(MONEY),
        }
    )


def deduplicate_fanned_out_facts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate facts on all columns but the product key, keeping the key of the price paid.

    ``source_rows`` counts the input facts merged into each row. If no version's price matches the
    total, ``price_fits`` is false and the smallest key is kept.
    """
    matching_key = F.min(
        F.when(line_total() == F.col("total_price"), F.col(PRODUCT_KEY))
    )
    return (
        star_join(facts, products, PRODUCT_KEY, ["price"])
        .groupBy(*facts.drop(PRODUCT_KEY).columns)
        .agg(
            F.coalesce(matching_key, F.min(PRODUCT_KEY)).alias(PRODUCT_KEY),
            F.count("*").alias("source_rows"),
            matching_key.isNotNull().alias("price_fits"),
        )
        .select(*facts.columns, "source_rows", "price_fits")
    )


def migrate_to_content_keys(
    products: DataFrame, facts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rewrite a star schema with content keys and return the old-to-new key mapping.

    Orphaned facts get a null key, and dimension rows are deduplicated by version. During an
    in-place migration, the dimension holds both old and new keys while the facts are rewritten,
    so an interruption at any point preserves referential integrity.
    """
    dimension = dim_products(products)
    rekeyed_products = add_surrogate_key(
        products.withColumnRenamed(PRODUCT_KEY, "old_key"), VERSION_COLUMNS, PRODUCT_KEY
    )
    key_mapping = spool(rekeyed_products.select("old_key", PRODUCT_KEY))
    rekeyed_facts = star_join(
        facts.withColumnRenamed(PRODUCT_KEY, "old_key"),
        key_mapping,
        "old_key",
        [PRODUCT_KEY],
    )
    if warehouse.facts.exists():
        interim_dimension = require_unique_keys(
            products.unionByName(dimension).distinct(), PRODUCT_KEY
        )
        for table, df in (
            (warehouse.products, interim_dimension),
            (warehouse.facts, rekeyed_facts),
            (warehouse.products, dimension),
        ):
            table.exchange(table.files(), df)
    else:
        warehouse.replace_star(dimension, rekeyed_facts)
    return key_mapping.withColumnRenamed(PRODUCT_KEY, "new_key")


def fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much a join on product id would inflate each product's fact count and revenue."""
    return compute_fanout_by_product(read_dataset(spark, data_dir, "raw_sales"))


def repair_fanned_out_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the fact table with one row per sale and return it with diagnostic columns.

    An existing star schema in ``target`` is repaired in place. Otherwise the one in ``data_dir``
    is repaired and written to ``target``.
    """
    warehouse = Warehouse(spark, target)
    products, facts = warehouse.star_or(data_dir)
    repaired_facts = spool(deduplicate_fanned_out_facts(facts, products))
    if not warehouse.products.exists():
        warehouse.products.replace(products)
    if warehouse.facts.exists():
        warehouse.facts.exchange(warehouse.facts.files(), repaired_facts)
    else:
        warehouse.take_in_facts(repaired_facts)
    return repaired_facts


def rekey_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate the star schema to keys that are stable across reloads, and count facts per key."""
    warehouse = Warehouse(spark, target)
    if warehouse.facts.exists():
        products, facts = warehouse.star_or(data_dir)
    else:
        # A target dimension without a fact table is partial output from an interrupted run.
        products = read_dataset(spark, data_dir, "stored_products")
        facts = read_dataset(spark, data_dir, "stored_facts")
    key_mapping = migrate_to_content_keys(products, facts, warehouse)
    fact_counts = (
        warehouse.facts.read().groupBy(F.col(PRODUCT_KEY).alias("new_key")).count()
    )
    return key_mapping.join(fact_counts, "new_key", "left").select(
        "old_key", "new_key", coalesce_zero("count").alias("sale_count")
    )
