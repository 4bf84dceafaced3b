"""Idempotent incremental loads that preserve existing surrogate keys.

The dimension is always written before the facts to maintain referential integrity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.dimensions import lookup_member_keys, require_unique_keys
from tillstar.operators.joins import anti_join_ids
from tillstar.operators.rows import enrich
from tillstar.plans.warehouse.changes import get_latest_messages, drop_cancellations
from tillstar.plans.warehouse.star import (
    PRODUCT_KEY,
    Warehouse,
    build_facts_by_lookup,
    join_product_versions,
)
from tillstar.schemas import FACTS_SCHEMA, VERSION_COLUMNS
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset
from tillstar.sources.quarantine import quarantine_missing_order_ids


def append_orders(warehouse: Warehouse, sales: DataFrame) -> str:
    """Append sales for orders not yet in the fact table, and return the load id."""
    existing_facts = warehouse.facts.recover().read()
    new_sales = anti_join_ids(
        quarantine_missing_order_ids(sales, warehouse.root), existing_facts, "order_id"
    )
    versions = warehouse.add_versions(new_sales).versions
    partition_spec = warehouse.facts.layout.gathering()
    facts = lookup_member_keys(
        enrich(new_sales), versions, VERSION_COLUMNS, PRODUCT_KEY, partition_spec
    )
    return warehouse.facts.append(facts, gathered=True)


def apply_order_changes(warehouse: Warehouse, latest_messages: DataFrame) -> None:
    """Upsert new and amended orders and delete cancelled ones, given one message per order."""
    sales = drop_cancellations(latest_messages)
    facts = build_facts_by_lookup(sales, warehouse.add_versions(sales).versions)
    warehouse.facts.merge(latest_messages.select("order_id"), facts)


def upsert_product_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert the extract's new versions into the dimension and return each version with its key.

    ``previous_key`` is null for inserted versions. A version with several keys reports the smallest.
    """
    warehouse = Warehouse(spark, target)
    if not warehouse.products.exists():
        warehouse.products.replace(read_dataset(spark, data_dir, "stored_products"))
    require_unique_keys(
        warehouse.products.recover().read().select(PRODUCT_KEY), PRODUCT_KEY
    )
    load_id = warehouse.add_versions(read_dataset(spark, data_dir, "raw_sales")).load_id
    previous_key = F.min(F.when(~F.col("is_new"), F.col(PRODUCT_KEY))).alias(
        "previous_key"
    )
    products = warehouse.products.read_marking(load_id, "is_new")
    return products.groupBy(*VERSION_COLUMNS).agg(
        previous_key, F.min(PRODUCT_KEY).alias(PRODUCT_KEY)
    )


def append_new_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new orders from an overlapping extract and return all facts with an ``is_new`` flag."""
    warehouse = Warehouse.starting_from(spark, data_dir, target)
    load_id = append_orders(warehouse, read_dataset(spark, data_dir, "raw_sales"))
    facts = warehouse.facts.read_marking(load_id, "is_new")
    return join_product_versions(facts, warehouse.products.read()).select(
        *FACTS_SCHEMA.names, *VERSION_COLUMNS, "is_new"
    )


def merge_feed_into_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new, amended and cancelled orders into the star schema, and return all facts."""
    warehouse = Warehouse.starting_from(spark, data_dir, target)
    feed = read_dataset(spark, data_dir, "sales_feed")
    apply_order_changes(warehouse, checkpoint(get_latest_messages(feed)))
    return warehouse.facts_with_versions()
