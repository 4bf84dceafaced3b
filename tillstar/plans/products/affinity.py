"""Market basket analysis. A basket is the set of products one buyer ordered on one day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.baskets import Baskets
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import filter_dated_sales
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset


def build_baskets(sales: DataFrame) -> Baskets:
    """Build baskets from the raw sales that have a user id, an order date and a product id."""
    return Baskets(
        filter_dated_sales(sales, "user_id", "product_id"),
        ["user_id", "order_date"],
        "product_id",
    )


def find_top_copurchases(
    baskets: Baskets, count: int = 5, min_baskets: int = 3
) -> DataFrame:
    """List the products that share the most baskets with each product, with confidence and lift."""
    pairs = checkpoint(
        baskets.top_partners(count, min_baskets).join(baskets.supports, "item")
    )
    pairs = lookup_join(
        pairs, baskets.supports.toDF("partner", "partner_support"), "partner"
    )
    confidence = F.col("shared") / F.col("support")
    return pairs.select(
        F.col("item").alias("product_id"),
        "place",
        F.col("partner").alias("partner_id"),
        F.col("shared").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("partner_support") / baskets.count)).alias("lift"),
    )


def find_frequent_product_sets(
    baskets: Baskets, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """List the product itemsets that meet both ``min_baskets`` and the ``min_support`` fraction."""
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    return find_frequent_itemsets(baskets, min_count).select(
        F.array_join("items", "|").alias("product_set"),
        F.size("items").alias("set_size"),
        F.col("shared").alias("basket_count"),
        (F.col("shared") / baskets.count).alias("support"),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five co-purchased products for each product."""
    return find_top_copurchases(
        build_baskets(read_dataset(spark, data_dir, "raw_sales"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return find_frequent_product_sets(
        build_baskets(read_dataset(spark, data_dir, "raw_sales"))
    )
