"""Readers for the input datasets, each a Parquet file or directory named ``<dataset>.parquet``.

The root of a loaded warehouse also works as a source for the datasets that map to its tables.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.measures import sales_measures
from tillstar.operators.dimensions import star_join
from tillstar.operators.joins import is_broadcastable
from tillstar.sources.filesystem import Folder
from tillstar.sources.star_tables import fact_table, product_table, view_table
from tillstar.sources.tables import require_columns

DATASET_SCHEMAS = {
    "raw_sales": schemas.SALES_SCHEMA,
    "resent_sales": schemas.SALES_SCHEMA,
    "csv_uploads": schemas.UPLOADS_SCHEMA,
    "sales_feed": schemas.FEED_SCHEMA,
    "stored_facts": schemas.FACTS_SCHEMA,
    "stored_products": schemas.PRODUCTS_SCHEMA,
    "stored_view": schemas.ANALYTICS_VIEW_SCHEMA,
    "product_catalog": schemas.CATALOG_SCHEMA,
    "city_list": schemas.CITIES_SCHEMA,
}
_WAREHOUSE_TABLES = {
    "stored_facts": fact_table,
    "stored_products": product_table,
    "stored_view": view_table,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema. A missing dataset or column is an error."""
    schema = DATASET_SCHEMAS[name]
    filename = f"{name}.parquet"
    if name in _WAREHOUSE_TABLES and not (
        folder := Folder(spark, str(data_dir))
    ).exists(filename):
        table = _WAREHOUSE_TABLES[name](spark, folder.uri)
        if folder.exists(table.name):
            return table.read().select(*schema.names)
    require_columns(spark, f"{data_dir}/{filename}", schema.names)
    return spark.read.schema(schema).parquet(f"{data_dir}/{filename}")


def read_sales(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Read the stored facts joined with the given product dimension attributes."""
    facts = read_dataset(spark, data_dir, "stored_facts")
    products = read_dataset(spark, data_dir, "stored_products")
    return star_join(facts, products, "product_key", attributes)


def read_version_totals(
    spark: SparkSession, data_dir: str, *attributes: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Read partial sums of ``sale_count``, ``units`` and ``revenue`` with product ``attributes``.

    Pre-aggregating by product key avoids shuffling individual facts and prevents join key skew.
    ``split_by`` lists additional fact columns to group by. That finer aggregation is worth its
    shuffle only if the join also needs one, so it is skipped for broadcast joins.
    """
    facts = read_dataset(spark, data_dir, "stored_facts")
    products = read_dataset(spark, data_dir, "stored_products").select(
        "product_key", *attributes
    )
    can_broadcast = is_broadcastable(products)
    if can_broadcast and split_by:
        totals = facts.withColumnsRenamed(
            {"quantity": "units", "total_price": "revenue"}
        )
        totals = totals.withColumn("sale_count", F.lit(1))
    else:
        totals = facts.groupBy("product_key", *split_by).agg(*sales_measures())
    return totals.join(
        products.hint("broadcast" if can_broadcast else "merge"), "product_key", "left"
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a dataset as a stream that picks up new files as they arrive."""
    # Spark treats a plain stream path as a directory, whereas a glob can also match a single file.
    escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(data_dir))
    return (
        spark.readStream.schema(DATASET_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
