"""Recommend products that a buyer has not purchased yet.

The model is item-based nearest neighbours. A product's score is its overall popularity plus a
contribution from each purchased product that has it as a neighbour. Only those neighbours and the
best sellers can rank highest, so scoring them gives the exact top N over the whole catalog. The
cost scales with the number of purchases rather than with buyers times products.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import coalesce_zero, safe_divide
from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import NumberedRows, add_row_numbers, top_n_per_group
from tillstar.operators.rows import filter_dated_sales, repeat_rows
from tillstar.plans.products.affinity import build_baskets
from tillstar.scratch import checkpoint, spool
from tillstar.session import estimate_partition_count
from tillstar.sources.datasets import read_dataset

NEIGHBOURS = 10
_MIN_SHARED_BASKETS = 3
# Smoothing priors added to score denominators to down-weight small samples.
_PRODUCT_PRIOR, _BUYER_PRIOR = 10, 3
# Fixed-point scale: contributions are summed as integers so the result is order-independent.
_SCORE_SCALE = 10**12
_PRODUCTS_PER_PART = 1000
# Approximate shuffle size of one candidate row.
_CANDIDATE_BYTES = 32


def recommendations(
    sales: DataFrame,
    catalog: DataFrame,
    cutoff: dt.date,
    count: int = 10,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend ``count`` unpurchased catalog products per buyer, using sales before ``cutoff``.

    ``neighbours`` is the model's k: each purchased product contributes to the scores of the k
    products that share the most baskets with it. The cost is linear in k.
    """
    catalog_ids = catalog.select("product_id")
    training_sales = filter_dated_sales(sales).filter(F.col("order_date") < cutoff)
    baskets = build_baskets(
        lookup_join(training_sales, catalog_ids, "product_id", "semi")
    )
    ranked_items, catalog_size = _rank_by_popularity(baskets, catalog_ids.toDF("item"))
    purchase_counts = spool(
        baskets.members.groupBy("user_id", "item").agg(F.count("*").alias("times"))
    )
    buyers = spool(
        purchase_counts.groupBy("user_id").agg(
            F.count("*").alias("products"), F.sum("times").alias("purchases")
        )
    )
    purchased = lookup_join(purchase_counts, buyers, "user_id")

    # Take enough best sellers to leave ``count`` after excluding the buyer's purchased products.
    popular_limit = F.least(F.col("products") + count, F.lit(catalog_size))
    popular = lookup_join(
        repeat_rows(buyers, popular_limit, "position"), ranked_items, "position"
    )
    weight = F.col("times") / (F.col("purchases") + _BUYER_PRIOR)
    contribution = F.floor(weight * F.col("strength") * _SCORE_SCALE).alias("pull")
    related = lookup_join(
        purchased,
        _find_nearest_neighbours(baskets, ranked_items, neighbours),
        "item",
        "inner",
    )
    candidates = (
        _partition_candidates(related, "partner", "popularity", contribution)
        .unionByName(
            _partition_candidates(popular, "item", "popularity"),
            allowMissingColumns=True,
        )
        .unionByName(
            _partition_candidates(purchased, "item", "times"), allowMissingColumns=True
        )
    )
    rows_per_product = min(neighbours, catalog_size) + 2
    rows_per_buyer = min(count, catalog_size)
    max_candidates = (
        purchase_counts.count() * rows_per_product + buyers.count() * rows_per_buyer
    )
    num_partitions = estimate_partition_count(
        sales.sparkSession, max_candidates * _CANDIDATE_BYTES
    )
    score = F.max("popularity") + coalesce_zero(F.sum("pull")) / _SCORE_SCALE
    # Reuse one shuffle for both scoring and selecting the top N per salted key.
    partition_keys = ["user_id", "part"]
    sort_order = [F.desc("score"), "product_id"]
    scored = (
        candidates.repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys, "product_id")
        .agg(score.alias("score"), F.max("times").isNull().alias("unbought"))
        .filter("unbought")
    )
    partial_top_n = top_n_per_group(scored, partition_keys, sort_order, count)
    top_n = top_n_per_group(partial_top_n, ["user_id"], sort_order, count)
    return top_n.select("user_id", "place", "product_id", "score")


def _partition_candidates(
    candidates: DataFrame, product_column: str, *value_columns: Column | str
) -> DataFrame:
    """Add a ``part`` salt to each candidate to limit skew from buyers with many products."""
    salt = F.pmod(
        F.hash(product_column), F.ceil(F.col("products") / _PRODUCTS_PER_PART)
    )
    return candidates.select(
        "user_id",
        salt.alias("part"),
        F.col(product_column).alias("product_id"),
        *value_columns
    )


def _rank_by_popularity(baskets: Baskets, items: DataFrame) -> NumberedRows:
    """Rank all ``items`` by ``popularity`` (share of baskets), with the rank in ``position``."""
    popularity = coalesce_zero(safe_divide("support", F.lit(baskets.count))).alias(
        "popularity"
    )
    item_popularity = items.join(baskets.supports, "item", "left").select(
        "item", popularity
    )
    return add_row_numbers(item_popularity, [F.desc("popularity"), "item"], "position")


def _find_nearest_neighbours(
    baskets: Baskets, ranked_items: DataFrame, neighbours: int
) -> DataFrame:
    """Return each item's nearest neighbours with ``popularity`` and similarity (``strength``)."""
    partners = baskets.top_partners(neighbours, _MIN_SHARED_BASKETS)
    similarity = safe_divide("shared", F.col("support") + _PRODUCT_PRIOR).alias(
        "strength"
    )
    similarities = checkpoint(
        partners.join(baskets.supports, "item").select("item", "partner", similarity)
    )
    partner_popularity = ranked_items.select(
        F.col("item").alias("partner"), "popularity"
    )
    return checkpoint(lookup_join(similarities, partner_popularity, "partner"))


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2025, 4, 2),
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend ten catalog products to each buyer based on purchase history."""
    sales = read_dataset(spark, data_dir, "raw_sales")
    catalog = read_dataset(spark, data_dir, "product_catalog")
    return recommendations(sales, catalog, cutoff, neighbours=neighbours)
