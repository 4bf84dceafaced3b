"""Revenue rankings for products, cities and users. Ties are broken by key in ascending order."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    money_sum,
    money_sum_or_zero,
    safe_divide,
    rolled_up_measures,
)
from tillstar.operators.ordered import add_running_totals, top_n_per_group
from tillstar.operators.rows import filter_not_null
from tillstar.plans.dashboard.breakdowns import aggregate_sales_by
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset, read_version_totals


def sales_top_n(sales: DataFrame, dimension: str, count: int = 10) -> DataFrame:
    """Aggregate sales by ``dimension`` and return the top ``count`` values by revenue."""
    return rank_top_totals(aggregate_sales_by(sales, [dimension]), dimension, count)


def rank_top_totals(totals: DataFrame, dimension: str, count: int) -> DataFrame:
    """Return the top ``count`` ``dimension`` totals by revenue, with their rank in ``place``."""
    totals = filter_not_null(totals, dimension, "revenue")
    top_rows = totals.orderBy(F.desc("revenue"), dimension).limit(count)
    sortable_row = F.struct((-F.col("revenue")).alias("shortfall"), *top_rows.columns)
    return (
        top_rows.agg(F.sort_array(F.collect_list(sortable_row)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).alias("place"), "entry.*")
        .drop("shortfall")
    )


def rank_products_by_city(version_totals: DataFrame, count: int = 5) -> DataFrame:
    """Return each city's top ``count`` product names by revenue, plus a row for its other sales."""
    totals = checkpoint(
        filter_not_null(version_totals, "city")
        .groupBy("city", "product_name")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    top_products = top_n_per_group(
        filter_not_null(totals, "product_name"),
        ["city"],
        [F.desc("revenue"), "product_name"],
        count,
    )
    remainder = (
        totals.drop("product_name")
        .union(top_products.select("city", -F.col("sale_count"), -F.col("revenue")))
        .groupBy("city")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money_sum("revenue").alias("revenue"),
        )
        .filter(F.col("sale_count") > 0)
        .withColumn("place", F.lit(count + 1))
    )
    return top_products.unionByName(remainder, allowMissingColumns=True).select(
        "city", "place", "product_name", "sale_count", "revenue"
    )


def assign_abc_classes(
    version_totals: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class is based on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue")
    products = (
        filter_not_null(version_totals, "product_id")
        .groupBy("product_id")
        .agg(money_sum(revenue).alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = add_running_totals(
        products, [revenue.desc(), "product_id"], {"place": F.lit(1), "earned": revenue}
    )
    preceding_scaled = (F.col("earned") - revenue) * 100
    total = F.col("earned_overall")
    abc_class = (
        F.when(preceding_scaled < total * a_percent, "A")
        .when(preceding_scaled < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "place",
        "revenue",
        safe_divide("earned", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def top_sellers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the top products, cities and buyers by revenue."""
    facts = read_dataset(spark, data_dir, "stored_facts")
    version_totals = read_version_totals(spark, data_dir, "product_name")
    product_totals = version_totals.groupBy("product_name").agg(*rolled_up_measures())
    rankings = [
        top_rows.select(
            F.lit(list_name).alias("list_name"),
            "place",
            F.col(dimension).cast("string").alias("label"),
            "sale_count",
            "units",
            "revenue",
        )
        for list_name, dimension, top_rows in (
            (
                "product",
                "product_name",
                rank_top_totals(product_totals, "product_name", count),
            ),
            ("city", "city", sales_top_n(facts, "city", count)),
            ("user", "user_id", sales_top_n(facts, "user_id", count)),
        )
    ]
    return reduce(DataFrame.union, rankings)


def top_products_per_city(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each city's best-selling products and the remainder, which add up to its total."""
    version_totals = read_version_totals(
        spark, data_dir, "product_name", split_by=["city"]
    )
    return rank_products_by_city(version_totals, count)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share to identify the main revenue drivers."""
    return assign_abc_classes(read_version_totals(spark, data_dir, "product_id"))
