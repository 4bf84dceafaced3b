"""Extract cleaning: order deduplication and standardisation of product and city spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import spelling_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import filter_not_null
from tillstar.scratch import checkpoint, new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.sources.quarantine import quarantine_missing_order_ids


def deduplicate_by_order(sales: DataFrame) -> DataFrame:
    """Keep each order's most complete row, breaking ties by ascending values with nulls last.

    ``copy_count`` is the order's row count and ``variant_count`` its distinct row count. Most
    orders appear once, so ids are counted first and only duplicated orders are compared row by row.
    """
    order_counts = sales.groupBy("order_id").count()
    duplicate_ids = checkpoint(
        order_counts.filter(F.col("count") > 1).select("order_id")
    )
    one = F.lit(1).cast("bigint")
    unique_orders = lookup_join(sales, duplicate_ids, "order_id", "anti").withColumns(
        {"copy_count": one, "variant_count": one}
    )
    return unique_orders.unionByName(
        _select_most_complete_rows(
            lookup_join(sales, duplicate_ids, "order_id", "semi")
        )
    )


def _select_most_complete_rows(sales: DataFrame) -> DataFrame:
    value_columns = [name for name in sales.columns if name != "order_id"]
    null_count = sum(F.col(name).isNull().cast("int") for name in value_columns)
    nulls_last_keys = [
        key
        for name in value_columns
        for key in (F.col(name).isNull().alias(f"no_{name}"), name)
    ]
    return (
        sales.groupBy("order_id", *value_columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.min(F.struct(null_count.alias("nulls"), *nulls_last_keys)).alias("best"),
            F.sum("count").alias("copy_count"),
            F.count("*").alias("variant_count"),
        )
        .select(
            "order_id",
            *[f"best.{name}" for name in value_columns],
            "copy_count",
            "variant_count",
        )
    )


def conform_text(sales: DataFrame, catalog: DataFrame, cities: DataFrame) -> DataFrame:
    """Standardise product and city spellings against the master data and flag the matches.

    Matching ignores case, whitespace and Unicode normalisation form, but is accent-sensitive.
    """
    masters_by_flag = {
        "product_listed": catalog.select("product_id", "product_name", "category"),
        "city_listed": cities.select("city"),
    }
    conformed = sales
    for flag, master in masters_by_flag.items():
        conformed = lookup_join(
            conformed, _match_spellings_to_master(sales, master), master.columns[0]
        )
        canonical_values = {
            name: F.coalesce(f"entry.{name}", name) for name in master.columns
        }
        is_matched = F.col("entry").isNotNull()
        conformed = conformed.withColumns({**canonical_values, flag: is_matched}).drop(
            "entry"
        )
    return conformed


def _match_spellings_to_master(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Map each distinct spelling to a master ``entry``, joining on the master's first column."""
    column = master.columns[0]
    join_key = spelling_key(column).alias("key")
    master_entries = master.groupBy(join_key).agg(
        F.min(F.struct(*master.columns)).alias("entry")
    )
    spellings = (
        filter_not_null(sales, column)
        .select(column)
        .distinct()
        .select(column, join_key)
    )
    return checkpoint(spellings.join(master_entries, "key", "left").drop("key"))


def dedupe_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the extract to one row per order, quarantining rows without an order id."""
    sales = read_dataset(spark, data_dir, "raw_sales")
    target = target or new_scratch_path(spark, "warehouse")
    return deduplicate_by_order(quarantine_missing_order_ids(sales, target))


def conform_sales_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the extract's spellings so variants don't split dimension rows or chart groups."""
    return conform_text(
        read_dataset(spark, data_dir, "raw_sales"),
        read_dataset(spark, data_dir, "product_catalog"),
        read_dataset(spark, data_dir, "city_list"),
    )
