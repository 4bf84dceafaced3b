"""Read-only previews of individual load steps, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.dimensions import (
    distinct_members,
    deduplicate_members,
    add_surrogate_key,
)
from tillstar.operators.rows import cast_order_date, select_and_rename, total_price
from tillstar.plans.warehouse.star import PRODUCT_KEY, fact_sales, build_facts_by_lookup
from tillstar.schemas import FACTS_SCHEMA, HEADER_NAMES, VERSION_COLUMNS
from tillstar.sources.datasets import read_dataset, read_sales


def sales_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with each order's total price."""
    return total_price(read_dataset(spark, data_dir, "raw_sales"))


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with ``order_date`` parsed as a date."""
    return cast_order_date(read_dataset(spark, data_dir, "raw_sales"))


def sales_under_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with its columns renamed to match the order file headers."""
    return select_and_rename(read_dataset(spark, data_dir, "raw_sales"), HEADER_NAMES)


def sold_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product versions in the extract."""
    return distinct_members(read_dataset(spark, data_dir, "raw_sales"), VERSION_COLUMNS)


def sales_with_content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with the content key of each order's product version."""
    return add_surrogate_key(
        read_dataset(spark, data_dir, "raw_sales"), VERSION_COLUMNS, PRODUCT_KEY
    )


def facts_of_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that a full load of the extract would write."""
    return fact_sales(read_dataset(spark, data_dir, "raw_sales"))


def facts_with_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract as facts with existing dimension keys; new versions get a null key."""
    sales = read_dataset(spark, data_dir, "raw_sales")
    versions = deduplicate_members(
        read_dataset(spark, data_dir, "stored_products"), VERSION_COLUMNS, PRODUCT_KEY
    )
    return build_facts_by_lookup(sales, versions).select(*FACTS_SCHEMA.names)


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored facts joined to their product version attributes."""
    return read_sales(spark, data_dir, *VERSION_COLUMNS)
