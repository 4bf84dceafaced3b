"""Sketches and samples of the analytics view for fast approximate queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import ALL_TIME, period_start, truncate_to_grains
from tillstar.functions.measures import safe_divide
from tillstar.operators.dimensions import star_join
from tillstar.operators.rows import filter_not_null
from tillstar.operators.sampling import stratified_sample
from tillstar.schemas import ANALYTICS_VIEW_SCHEMA
from tillstar.scratch import new_scratch_path
from tillstar.sources.datasets import read_dataset, read_sales
from tillstar.sources.tables import Table

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Summarise the buyers of each category and month in a HyperLogLog sketch."""
    month = period_start(F.col("order_date"), "month").alias("order_month")
    return (
        filter_not_null(sales, "user_id", "order_date")
        .groupBy("category", month)
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`buyer_sketches` into estimates per month, per year and for all time."""
    periods = truncate_to_grains(F.col("order_month"), ("month", "year", ALL_TIME))
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("user_estimate"),
        )
    )


def sample_by_category(
    facts: DataFrame,
    products: DataFrame,
    seed: int = 0,
    percent: int = 2,
    min_rows: int = 100,
) -> DataFrame:
    """Sample ``percent`` of each category's sales, with a ``min_rows`` floor for small categories.

    ``facts`` must be read directly from files, because the sampling key is a hash of the file path
    and row index. This lets duplicate rows be sampled independently. Multiplying by ``weight``
    turns sums over the sample into estimates for all sales.
    """

    def compute_sample_size(row_count: Column) -> Column:
        return F.greatest(F.ceil(row_count * percent / 100), F.lit(min_rows))

    def add_category(df: DataFrame) -> DataFrame:
        return star_join(df, products, "product_key", ["category"])

    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    sales = add_category(
        facts.select("*", F.xxhash64(path_suffix, "_metadata.row_index").alias("place"))
    )
    stratum_sizes = (
        add_category(facts.groupBy("product_key").count())
        .groupBy("category")
        .sum("count")
    )
    sample = stratified_sample(
        sales, "category", compute_sample_size, seed, "place", stratum_sizes
    )
    # Product names are long, so join them only after sampling.
    return star_join(sample, products, "product_key", ["product_name", "price"]).select(
        *ANALYTICS_VIEW_SCHEMA.names,
        F.col("stratum_rows").alias("category_rows"),
        safe_divide("stratum_rows", "sample_rows").alias("weight"),
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches per category, and estimate distinct buyers from them alone."""
    sketches = buyer_sketches(read_sales(spark, data_dir, "category"))
    root = target or new_scratch_path(spark, "warehouse")
    table = Table(spark, root, "buyer_sketches", sketches.schema)
    return estimate_distinct_buyers(table.replace(sketches).read())


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted, reproducible sample of the analytics view for quick exploration."""
    facts = read_dataset(spark, data_dir, "stored_facts")
    return sample_by_category(
        facts, read_dataset(spark, data_dir, "stored_products"), seed
    )
