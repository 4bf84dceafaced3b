"""Sales totals and breakdowns. Null keys form their own groups, and sums ignore null values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.bitsets import word_bits, word_index
from tillstar.functions.measures import (
    money_sum_or_zero,
    coalesce_zero,
    safe_divide,
    rolled_up_measures,
    sales_measures,
)
from tillstar.operators.rows import filter_not_null
from tillstar.scratch import new_scratch_path
from tillstar.session import estimate_partition_count
from tillstar.sources.datasets import read_dataset, read_sales, read_version_totals
from tillstar.sources.tables import Table

_CUBE_FLAGS = {
    "order_year": "all_years",
    "city": "all_cities",
    "category": "all_categories",
}
# Approximate shuffle size of one cube cell.
_CELL_BYTES = 48


def compute_headline_metrics(sales: DataFrame) -> DataFrame:
    """Return one row of totals, with exact counts of distinct orders and buyers.

    Each sale is exploded into an order row and a buyer row, so one scan builds both ID bitsets.
    """
    exploded_ids = F.posexplode(F.array("order_id", "user_id")).alias("id_kind", "id")
    partial_totals = (
        sales.select("quantity", "total_price", exploded_ids)
        .groupBy("id_kind", word_index("id"))
        .agg(*sales_measures(), F.bit_count(word_bits(F.col("id"))).alias("ids"))
    )

    def sum_measure(column: str, id_kind: int = 0) -> Column:
        return F.sum(F.when(F.col("id_kind") == id_kind, F.col(column)))

    return partial_totals.agg(
        coalesce_zero(sum_measure("sale_count")).alias("sale_count"),
        sum_measure("units").alias("units"),
        sum_measure("revenue").alias("revenue"),
        coalesce_zero(sum_measure("ids")).alias("order_count"),
        coalesce_zero(sum_measure("ids", id_kind=1)).alias("user_count"),
    ).withColumn("average_order_value", safe_divide("revenue", "order_count"))


def aggregate_sales_by(
    sales: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Count sales and sum units and revenue for each combination of ``dimensions``."""
    return sales.groupBy(*dimensions).agg(*sales_measures())


def compute_category_shares(totals: DataFrame) -> DataFrame:
    """Roll up totals by city and category, with each category's share of its city's revenue."""
    city_revenue = F.sum("revenue").over(Window.partitionBy("city"))
    breakdown = totals.groupBy("city", "category").agg(*rolled_up_measures())
    return breakdown.withColumn("city_share", safe_divide("revenue", city_revenue))


def compute_subtotals(sales: DataFrame) -> DataFrame:
    """Compute a cube over year, city and category, with exact distinct buyer counts.

    Sales are pre-aggregated once at the finest grain, split by buyer bitset word. Sums and buyer
    counts are rolled up from these cells, which distributes even the grand total across all tasks.
    Each cell feeds eight grouping sets, so cells are first repartitioned by word to bound the
    partition size.
    """
    base_cells = (
        sales.withColumns(
            {"order_year": F.year("order_date"), "word": word_index("user_id")}
        )
        .groupBy("word", *_CUBE_FLAGS)
        .agg(*sales_measures(), word_bits(F.col("user_id")).alias("bits"))
    )
    flags = [(F.grouping(name) == 1).alias(flag) for name, flag in _CUBE_FLAGS.items()]
    grouping_sets = [["word"]]
    for dimension in _CUBE_FLAGS:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    num_partitions = estimate_partition_count(
        sales.sparkSession, sales.count() * len(grouping_sets) * _CELL_BYTES
    )
    return (
        base_cells.repartition(num_partitions, "word")
        .groupingSets(grouping_sets, "word", *_CUBE_FLAGS)
        .agg(
            *flags, *rolled_up_measures(), F.bit_count(F.bit_or("bits")).alias("users")
        )
        .groupBy(*_CUBE_FLAGS.values(), *_CUBE_FLAGS)
        .agg(*rolled_up_measures(), coalesce_zero(F.sum("users")).alias("user_count"))
    )


def pivot_revenue_by_quarter(sales: DataFrame) -> DataFrame:
    """Pivot revenue from dated sales into one row per city and year and one column per quarter."""
    quarter = F.quarter("order_date")
    amount = F.col("total_price")
    quarterly_revenues = [
        money_sum_or_zero(F.when(quarter == number, amount)).alias(f"revenue_q{number}")
        for number in (1, 2, 3, 4)
    ]
    return (
        filter_not_null(sales, "order_date")
        .groupBy("city", F.year("order_date").alias("order_year"))
        .agg(*quarterly_revenues, money_sum_or_zero().alias("revenue"))
    )


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, units, orders, buyers and the average order value."""
    return compute_headline_metrics(read_dataset(spark, data_dir, "stored_facts"))


def sales_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by city and category, with each category's share of city revenue."""
    return compute_category_shares(
        read_version_totals(spark, data_dir, "category", split_by=["city"])
    )


def sales_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the sales cube, which serves dashboard filters without scanning the fact table."""
    cube = compute_subtotals(read_sales(spark, data_dir, "category"))
    table = Table(
        spark, target or new_scratch_path(spark, "warehouse"), "sales_cube", cube.schema
    )
    return table.replace(cube).read()


def city_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue with cities and years as rows and quarters as columns."""
    return pivot_revenue_by_quarter(read_dataset(spark, data_dir, "stored_facts"))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by category and product name."""
    dimensions = ["category", "product_name"]
    version_totals = read_version_totals(spark, data_dir, *dimensions)
    return version_totals.groupBy(*dimensions).agg(*rolled_up_measures())
