"""Warehouse table definitions: names, schemas and partition layouts."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillstar.schemas import (
    ANALYTICS_VIEW_SCHEMA,
    FACTS_SCHEMA,
    PRODUCTS_SCHEMA,
    STORED_NAMES,
)
from tillstar.sources.tables import DateLayout, Table


def product_table(spark: SparkSession, root: str) -> Table:
    """Open the product dimension."""
    return Table(spark, root, "dim_products", PRODUCTS_SCHEMA, None, STORED_NAMES)


def fact_table(
    spark: SparkSession,
    root: str,
    columns: StructType = FACTS_SCHEMA,
    grain: str | None = None,
) -> Table:
    """Open the fact table with its stored schema and partition grain.

    A new table uses ``columns`` and ``grain`` (monthly by default). An existing table must have
    the requested columns and grain.
    """
    layout = DateLayout("order_date", grain or DateLayout.grain)
    requested_table = Table(spark, root, "fact_sales", columns, layout)
    stored_table = requested_table.as_stored()
    return requested_table if grain and stored_table.layout != layout else stored_table


def view_table(spark: SparkSession, root: str) -> Table:
    """Open the materialized analytics view."""
    layout = DateLayout("order_date")
    return Table(
        spark, root, "mv_sales_analytics", ANALYTICS_VIEW_SCHEMA, layout, STORED_NAMES
    )
