"""Mask one sensitive column with random values, for test systems that need real data skew.

Masked values are derived from the order id, so the rows of an order stay consistent. Rows with a
null order id use a row hash instead.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.draws import UniformSampler
from tillstar.functions.keys import row_hash
from tillstar.plans.ingest.generate import OrderRanges, join_random_entry
from tillstar.schemas import SALES_SCHEMA
from tillstar.sources.datasets import read_dataset


def mask_buyers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Replace each order's user id with a random one."""
    masked_user_id = UniformSampler(seed, _order()).integer(
        "user_id", *OrderRanges().user_ids
    )
    return read_dataset(spark, data_dir, "raw_sales").withColumn(
        "user_id", masked_user_id
    )


def mask_cities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Replace each order's city with a random one from the city list."""
    sales, cities = (
        read_dataset(spark, data_dir, name) for name in ("raw_sales", "city_list")
    )
    sampler = UniformSampler(seed, F.col("_order"))
    sales_without_city = sales.withColumn("_order", _order()).drop("city")
    return join_random_entry(sales_without_city, sampler, cities, "city").select(
        *SALES_SCHEMA.names
    )


def mask_dates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Replace each order's date with a random one."""
    first_day, last_day = OrderRanges().days
    masked_date = UniformSampler(seed, _order()).date(
        "order_date", first_day, last_day + dt.timedelta(days=1)
    )
    return read_dataset(spark, data_dir, "raw_sales").withColumn(
        "order_date", masked_date.cast("string")
    )


def _order() -> Column:
    return F.coalesce("order_id", row_hash(*SALES_SCHEMA.names))
