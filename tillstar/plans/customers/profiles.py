"""Buyer profiles: lifetime metrics and RFM scores, with one row per buyer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_literal
from tillstar.functions.measures import money_sum_or_zero, sales_measures
from tillstar.operators.ordered import add_running_totals
from tillstar.operators.rows import filter_not_null
from tillstar.schemas import MONEY
from tillstar.scratch import checkpoint_with_metrics, new_scratch_path
from tillstar.sources.datasets import read_dataset, read_sales
from tillstar.sources.tables import Table

_SCORE_LEVELS = 5


def compute_user_dimension(sales: DataFrame) -> DataFrame:
    """Compute each buyer's lifetime metrics and most frequent city and category.

    Grouping sets aggregate a buyer's sales by order, city and category in one scan. The finer keys
    spread high-volume buyers across all tasks, and each grouping set supplies its own columns.
    """
    dimensions = ["order_id", "city", "category"]
    subtotals = (
        filter_not_null(sales, "user_id")
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            (F.grouping("city") == 0).alias("by_city"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            *sales_measures(),
        )
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col("by_city"), F.col(measure))).alias(measure)

    def get_most_frequent(dimension: str) -> Column:
        sort_key = F.struct((-F.col("sale_count")).alias("rarity"), dimension)
        return F.min(F.when(F.col(dimension).isNotNull(), sort_key))[dimension]

    return subtotals.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("order_id").alias("order_count"),
        *map(sum_measure, ("sale_count", "units", "revenue")),
        get_most_frequent("city").alias("home_city"),
        get_most_frequent("category").alias("top_category"),
    )


def aggregate_with_recency(sales: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate dated sales per buyer, adding recency in days as of the latest order overall."""
    buyers = (
        filter_not_null(sales, "user_id", "order_date")
        .groupBy("user_id")
        .agg(F.max("order_date").alias("last_date"), *measures)
    )
    buyers, metrics = checkpoint_with_metrics(buyers, latest=F.max("last_date"))
    recency = F.datediff(date_literal(metrics["latest"]), "last_date").alias(
        "recency_days"
    )
    return buyers.select("user_id", recency, *buyers.columns[2:])


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the share of buyers ranked strictly lower."""
    buyers = aggregate_with_recency(
        sales,
        F.count_distinct("order_id").alias("order_count"),
        money_sum_or_zero().alias("revenue"),
    )
    rfm_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "money_score": F.col("revenue"),
    }
    scores = dict.fromkeys(rfm_metrics, F.lit(1))
    for name, score, threshold in _compute_score_thresholds(buyers, rfm_metrics):
        scores[name] = F.when(rfm_metrics[name] >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    buyers: DataFrame, rfm_metrics: dict[str, Column]
) -> list:
    """Return the minimum value for each score, in ascending order, with up to five per metric."""
    frequencies = (
        buyers.select(
            *[metric.cast(MONEY).alias(name) for name, metric in rfm_metrics.items()]
        )
        .unpivot([], list(rfm_metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = add_running_totals(
        frequencies, ["merit"], {"seen": F.col("count")}, ["name"]
    )
    count_below = F.col("seen") - F.col("count")
    score = (
        F.call_function("div", count_below * _SCORE_LEVELS, F.col("seen_overall")) + 1
    )
    return sorted(
        ranked.groupBy("name", score.alias("score")).agg(F.min("merit")).collect()
    )


def build_user_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the user dimension table and return its contents."""
    users = compute_user_dimension(read_sales(spark, data_dir, "category"))
    table = Table(
        spark, target or new_scratch_path(spark, "warehouse"), "dim_users", users.schema
    )
    return table.replace(users).read()


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(read_dataset(spark, data_dir, "stored_facts"))
