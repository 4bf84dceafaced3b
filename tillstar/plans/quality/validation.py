"""Business rule validation and quarantine of invalid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import read_date
from tillstar.operators.joins import lookup_join
from tillstar.schemas import SALES_SCHEMA, TEXT, struct_of
from tillstar.scratch import new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.sources.quarantine import write_with_quarantine

FAILED_SALES_SCHEMA = struct_of(SALES_SCHEMA, reasons=TEXT)


def add_rule_violations(
    sales: DataFrame,
    catalog: DataFrame,
    cities: DataFrame,
    quantity_range: tuple[int, int] = (1, 5),
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules, or null for a valid sale."""
    joined = lookup_join(
        sales, catalog.select("product_id", "min_price", "max_price"), "product_id"
    )
    joined = lookup_join(
        joined, cities.select("city", F.lit(True).alias("served")), "city"
    )
    price = F.col("price")
    quantity = F.col("quantity")
    rules = {
        "missing_id": F.col("order_id").isNull() | F.col("user_id").isNull(),
        "unknown_product": F.col("min_price").isNull(),
        "bad_price": price.isNull()
        | ~price.between(F.col("min_price"), F.col("max_price")),
        "bad_quantity": quantity.isNull() | ~quantity.between(*quantity_range),
        "bad_date": read_date(F.col("order_date")).isNull(),
        "unknown_city": F.col("served").isNull(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    validated = joined.select(*sales.columns, reasons.alias("reasons"))
    return validated.withColumn(
        "reasons", F.when(F.col("reasons") != "", F.col("reasons"))
    )


def validate_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the extract as accepted and quarantined orders, and return the quarantined rows."""
    validated = add_rule_violations(
        read_dataset(spark, data_dir, "raw_sales"),
        read_dataset(spark, data_dir, "product_catalog"),
        read_dataset(spark, data_dir, "city_list"),
    )
    output_dir = f"{target or new_scratch_path(spark, 'warehouse')}/validated_sales"
    return write_with_quarantine(
        validated, "reasons", output_dir, SALES_SCHEMA, FAILED_SALES_SCHEMA
    ).quarantined
