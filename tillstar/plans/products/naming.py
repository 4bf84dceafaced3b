"""Entity resolution and category prediction based on product names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.text import normalize_text, words
from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import top_n_per_group
from tillstar.operators.rows import filter_not_null
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset


def resolve_product_identities(sales: DataFrame) -> DataFrame:
    """Group product ids linked transitively by shared names. The smallest id is the group id."""
    normalized_name = F.nullif(normalize_text("product_name"), F.lit("")).alias("name")
    name_counts = checkpoint(
        filter_not_null(sales, "product_id")
        .groupBy("product_id", "product_name")
        .count()
        .select("product_id", normalized_name, "count")
    )
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = (
        filter_not_null(name_counts, "name")
        .groupBy("name")
        .agg(F.min("product_id").alias("smallest"))
    )
    edges = lookup_join(name_counts, min_ids, "name", "inner").select(
        "product_id", "smallest"
    )
    products = checkpoint(
        name_counts.groupBy("product_id")
        .agg(F.sum("count").alias("sales"))
        .join(
            connected_components(edges).toDF("product_id", "group_id"),
            "product_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    groups = products.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("sales").alias("group_sale_count")
    )
    return lookup_join(products.drop("sales"), groups, "group_id")


def predict_categories(names: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to distinct product ``names``, learning from ``training_data``.

    The model is a decision list. Each word maps to its most frequent category, and a name uses its
    highest-confidence rule. Names with no known words fall back to the most frequent category.
    """

    def explode_words(df: DataFrame, keep_column: str) -> DataFrame:
        return df.select(keep_column, F.explode(words("product_name")).alias("word"))

    # Smooth the denominator by 1 so that a word seen only once does not get full confidence.
    smoothed_total = F.sum("count").over(Window.partitionBy("word")) + 1
    candidate_rules = (
        explode_words(training_data, "category")
        .groupBy("word", "category")
        .count()
        .select(
            "word", "category", (F.col("count") / smoothed_total).alias("reliability")
        )
    )
    order_by = [F.desc("reliability"), "category"]
    rules = checkpoint(
        top_n_per_group(candidate_rules, ["word"], order_by, 1).drop("place")
    )
    matched_rules = lookup_join(
        explode_words(names, "product_name"), rules, "word", "inner"
    )
    best_matches = top_n_per_group(matched_rules, ["product_name"], order_by, 1)
    fallback = (
        training_data.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .limit(1)
    )
    predicted = F.coalesce("category", fallback.select("category").scalar())
    return names.join(best_matches, "product_name", "left").select(
        *names.columns, predicted.alias("predicted_category")
    )


def categorise_uncategorised(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict a category for each product name that has sales with a null category.

    Catalog entries with these names are held out of training, so predictions can be evaluated
    against ``listed_category`` without label leakage.
    """
    catalog_labels = catalog.groupBy("product_name").agg(
        F.min("category").alias("listed_category")
    )
    names = checkpoint(
        filter_not_null(sales.filter(F.col("category").isNull()), "product_name")
        .groupBy("product_name")
        .agg(F.count("*").alias("sale_count"))
        .join(catalog_labels, "product_name", "left")
    )
    training_data = lookup_join(
        catalog, names.select("product_name"), "product_name", "anti"
    )
    return predict_categories(names, training_data)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link product ids across renames and relistings, so that each product is reported once."""
    return resolve_product_identities(read_dataset(spark, data_dir, "raw_sales"))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing categories from product names, to shrink the dashboard's unknown group."""
    sales = read_dataset(spark, data_dir, "raw_sales")
    return categorise_uncategorised(
        sales, read_dataset(spark, data_dir, "product_catalog")
    )
