"""Pricing analytics: price history, outliers, elasticity and the price-volume revenue bridge."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import period_start
from tillstar.functions.measures import money_sum_or_zero
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import compute_exact_quantiles
from tillstar.operators.rows import filter_dated_sales, filter_not_null
from tillstar.schemas import MONEY
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset, read_sales


def build_price_periods(sales: DataFrame) -> DataFrame:
    """Build price validity periods for each product from its most frequent price per day.

    The window runs over daily aggregates, so each partition is bounded by the number of days.
    """
    modal_price = F.max(F.struct("count", "price"))["price"]
    daily_prices = (
        filter_dated_sales(sales, "product_id", "price")
        .groupBy("product_id", "order_date", "price")
        .count()
        .groupBy("product_id", "order_date")
        .agg(modal_price.alias("price"), F.sum("count").alias("sales"))
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("order_date")
    return (
        daily_prices.withColumn(
            "changed", F.col("price") != F.lag("price").over(date_window)
        )
        .withColumn("period", F.count_if("changed").over(date_window))
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("order_date").alias("valid_from"), F.sum("sales").alias("sale_count")
        )
        .withColumn(
            "valid_to", F.lead("valid_from").over(product_window.orderBy("valid_from"))
        )
        .select("product_id", "valid_from", "valid_to", "price", "sale_count")
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median."""
    priced_sales = filter_not_null(sales, "product_id", "price").select(
        "order_id", "product_id", "price"
    )
    price = F.col("price")
    median = F.col("median_price")
    price_counts = priced_sales.groupBy("product_id", "price").count()
    medians = checkpoint(
        compute_exact_quantiles(
            price_counts, ["product_id"], "price", {"median_price": 50}
        )
        .filter((F.col("count") >= min_sales) & (median > 0))
        .drop("count")
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(priced_sales, medians, "product_id", "inner")
        .filter(direction.isNotNull())
        .withColumns({"median_price": median.cast("double"), "direction": direction})
    )


def estimate_elasticities(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Regress log quantity on log price for each product sold at more than one price."""
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    quantity_varies = F.min("quantity") < F.max("quantity")
    slope = F.when(quantity_varies, F.regr_slope(log_quantity, log_price)).otherwise(
        0.0
    )
    return (
        filter_not_null(sales, "product_id")
        .filter((F.col("price") > 0) & (F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("price").alias("price_count"),
            F.round(slope, 6).alias("elasticity"),
            F.round(F.regr_intercept(log_quantity, log_price), 6).alias("intercept"),
        )
        .filter((F.col("sale_count") >= min_sales) & (F.col("price_count") > 1))
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Split quarterly revenue change per category into volume, price, gained and lost effects."""
    # Each sale counts in its own quarter and in the next quarter's prior-period baseline.
    months_ahead = F.col("months_ahead")
    quarter = F.add_months(period_start(F.col("order_date"), "quarter"), months_ahead)
    quarterly_sales = (
        filter_not_null(sales, "product_id", "order_date")
        .filter((F.col("quantity") > 0) & (F.col("total_price") > 0))
        .withColumn("months_ahead", F.explode(F.lit([0, 3])))
        .groupBy("category", quarter.alias("quarter_start"), "product_id")
        .agg(
            F.sum(F.when(months_ahead == 0, F.col("quantity"))).alias("units"),
            F.sum(F.when(months_ahead == 0, F.col("total_price"))).alias("revenue"),
            F.sum(F.when(months_ahead > 0, F.col("quantity"))).alias("past_units"),
            F.sum(F.when(months_ahead > 0, F.col("total_price"))).alias("past_revenue"),
        )
    )
    revenue = F.col("revenue")
    prior_revenue = F.col("past_revenue")
    revenue_at_prior_price = F.col("held")
    effects = {
        "volume_effect": revenue_at_prior_price - prior_revenue,
        "price_effect": revenue - revenue_at_prior_price,
        "gained_effect": F.when(prior_revenue.isNull(), revenue),
        "lost_effect": F.when(revenue.isNull(), -prior_revenue),
    }
    revenue_change = sum(map(F.col, effects)).cast(MONEY).alias("revenue_change")
    return (
        quarterly_sales.withColumn(
            "held", _scale_amount(prior_revenue, F.col("units"), F.col("past_units"))
        )
        .groupBy("category", "quarter_start")
        .agg(
            *[
                money_sum_or_zero(effect).alias(name)
                for name, effect in effects.items()
            ],
            ((F.count(revenue) > 0) & (F.count(prior_revenue) > 0)).alias(
                "sold_in_both"
            ),
        )
        .filter("sold_in_both")
        .select("category", "quarter_start", revenue_change, *effects)
    )


def _scale_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Scale a positive amount by a fraction and round half up to cents.

    Uses integer cents and exact division to avoid the double rounding of decimal division.
    """
    dividend = (amount * 200).cast("decimal(38,0)") * numerator + denominator
    divisor = denominator.cast("decimal(20,0)") * 2
    return ((dividend - dividend % divisor) / (divisor * 100)).cast(MONEY)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each product's most frequent daily price."""
    return build_price_periods(read_dataset(spark, data_dir, "raw_sales"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced far from the product median, such as data entry errors and giveaways."""
    return find_price_outliers(read_dataset(spark, data_dir, "raw_sales"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each product."""
    return estimate_elasticities(read_dataset(spark, data_dir, "raw_sales"))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute quarterly revenue changes to volume, price, and gained and lost products."""
    return compute_revenue_bridge(read_sales(spark, data_dir, "product_id", "category"))
