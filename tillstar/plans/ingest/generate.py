"""Generate synthetic order extracts of any size to test a warehouse before real data arrives."""

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.draws import UniformSampler
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import add_row_numbers
from tillstar.schemas import CATALOG_SCHEMA, CITIES_SCHEMA, PRICE, SALES_SCHEMA
from tillstar.scratch import new_scratch_path
from tillstar.sources.csv_files import read_sales_csv, write_sales_csv
from tillstar.sources.datasets import read_dataset

_ORDERS_PER_TASK = 2_000_000

# The demo shop's products (id, name, category, min price, max price) and its cities.
DEMO_PRODUCTS = (
    ("P001", "Laptop", "Electronics", 7000, 9000),
    ("P002", "Mouse", "Electronics", 100, 200),
    ("P003", "Keyboard", "Electronics", 250, 400),
    ("P004", "T-shirt", "Clothing", 80, 150),
    ("P005", "Coffee Maker", "Appliances", 400, 600),
    ("P006", "Book - Python", "Books", 70, 100),
    ("P007", "Desk Lamp", "Appliances", 150, 250),
    ("P008", "Sneakers", "Clothing", 300, 800),
    ("P009", "Monitor", "Electronics", 1500, 3000),
    ("P010", "Backpack", "Accessories", 200, 500),
)
DEMO_CITIES = (
    "Beijing",
    "Shanghai",
    "Guangzhou",
    "Shenzhen",
    "Chengdu",
    "Hangzhou",
    "Wuhan",
    "Chongqing",
)


@dataclass(frozen=True)
class OrderRanges:
    """Inclusive lower and upper bounds for the randomly generated columns."""

    user_ids: tuple[int, int] = (100, 50_000)
    quantities: tuple[int, int] = (1, 5)
    days: tuple[dt.date, dt.date] = (dt.date(2022, 1, 1), dt.date(2024, 5, 31))


def create_demo_reference_data(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the catalog and the city list of a small demo shop."""
    products = [
        (*attrs, Decimal(low), Decimal(high)) for *attrs, low, high in DEMO_PRODUCTS
    ]
    cities = [(city,) for city in DEMO_CITIES]
    return spark.createDataFrame(products, CATALOG_SCHEMA), spark.createDataFrame(
        cities, CITIES_SCHEMA
    )


def generate_sales(
    catalog: DataFrame,
    cities: DataFrame,
    count: int,
    seed: int = 0,
    ranges: OrderRanges = OrderRanges(),
) -> DataFrame:
    """Generate orders 1 to ``count``, sampling uniformly from a product catalog and a city list.

    The output is deterministic for a given seed and reference data, regardless of input row order
    or cluster configuration.
    """
    spark = catalog.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _ORDERS_PER_TASK
    )
    orders = spark.range(1, count + 1, numPartitions=num_partitions).toDF("order_id")
    sampler = UniformSampler(seed, F.col("order_id"))
    orders = join_random_entry(orders, sampler, catalog, "product_id")
    orders = join_random_entry(orders, sampler, cities, "city")
    first_day, last_day = ranges.days
    order_date = sampler.date("order_date", first_day, last_day + dt.timedelta(days=1))
    random_columns = {
        "user_id": sampler.integer("user_id", *ranges.user_ids),
        "price": _random_price(sampler),
        "quantity": sampler.integer("quantity", *ranges.quantities).cast("int"),
        "order_date": order_date.cast("string"),
    }
    return orders.withColumns(random_columns).select(*SALES_SCHEMA.names)


def join_random_entry(
    orders: DataFrame, sampler: UniformSampler, lookup: DataFrame, key: str
) -> DataFrame:
    """Join each order to a random row of a lookup table of any size. ``key`` must be unique."""
    lookup, row_count = add_row_numbers(lookup, [key], "_entry")
    if not row_count:
        raise ValueError(f"there is no {key} to draw from")
    keyed_orders = orders.withColumn("_entry", sampler.integer(key, 1, row_count))
    return lookup_join(keyed_orders, lookup, "_entry").drop("_entry")


def _random_price(sampler: UniformSampler) -> Column:
    """Sample an integer price in the product's range, or use ``min_price`` if there is none."""
    low = F.ceil("min_price").cast("bigint")
    high = F.floor("max_price").cast("bigint")
    sampled_price = sampler.integer("price", low, high).cast(PRICE)
    return F.when(low <= high, sampled_price).otherwise(F.col("min_price"))


def generate_sales_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    count: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible extract of synthetic orders as CSV and read it back."""
    target = target or new_scratch_path(spark, "generated-sales")
    catalog = read_dataset(spark, data_dir, "product_catalog")
    cities = read_dataset(spark, data_dir, "city_list")
    write_sales_csv(generate_sales(catalog, cities, count, seed), target)
    return read_sales_csv(spark, target)


def stand_in_extract(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate as many orders as the real extract has, for load tests without real buyer data."""
    catalog = read_dataset(spark, data_dir, "product_catalog")
    cities = read_dataset(spark, data_dir, "city_list")
    return generate_sales(
        catalog, cities, read_dataset(spark, data_dir, "raw_sales").count(), seed
    )
