"""Purchase sequence analysis: product transitions and repurchase intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.graphs import page_rank
from tillstar.operators.ordered import add_previous_row
from tillstar.operators.rows import filter_dated_sales
from tillstar.sources.datasets import read_dataset


def build_transition_edges(sales: DataFrame) -> DataFrame:
    """Count how often a buyer's next purchase after ``source`` is a different product, ``target``.

    A first purchase or a consecutive repeat adds a self-loop of weight 0, so every product appears.
    """
    order_by = ["order_date", "order_id", "product_id"]
    purchases = (
        filter_dated_sales(sales, "user_id", *order_by)
        .select("user_id", *order_by)
        .distinct()
    )
    source = F.coalesce("previous.product_id", "product_id")
    target = F.col("product_id")
    return (
        add_previous_row(purchases, order_by, ["user_id"])
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count_if(source != target).alias("weight"))
    )


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute per-product statistics on the days between a buyer's consecutive purchases.

    Aggregation state is bounded by the date range, both for the collected dates and for the
    distinct gaps that the median tracks.
    """
    dates = F.col("days")
    purchase_index = F.col("visit")
    gap = F.col("gap")
    gaps = F.transform(
        dates, lambda date, index: F.datediff(date, F.get(dates, index - 1))
    )
    return (
        filter_dated_sales(sales, "product_id", "user_id")
        .groupBy("product_id", "user_id")
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        .select("product_id", F.posexplode(gaps).alias("visit", "gap"))
        .groupBy("product_id")
        .agg(
            F.count_if(purchase_index == 0).alias("user_count"),
            F.count_if(purchase_index == 1).alias("repeat_users"),
            F.count(gap).alias("gap_count"),
            F.avg(gap).alias("mean_gap"),
            F.median(gap).alias("median_gap"),
        )
    )


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their PageRank in the purchase transition graph."""
    edges = build_transition_edges(read_dataset(spark, data_dir, "raw_sales"))
    return page_rank(edges).withColumnRenamed("node", "product_id")


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyer counts and repurchase intervals per product."""
    return compute_repurchase_intervals(read_dataset(spark, data_dir, "raw_sales"))
