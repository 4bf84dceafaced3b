"""Measures and aggregates shared by most reports. Monetary values always use decimal types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import AMOUNT, MONEY, PRICE


def line_total(price_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return price times quantity without precision loss, or null if either is null."""
    return (F.col(price_col).cast(PRICE) * F.col(quantity_col)).cast(AMOUNT)


def money_sum(amount: Column | str = "total_price") -> Column:
    """Sum amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str = "total_price") -> Column:
    """Sum amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid early decimal rounding. Return null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sales_measures(count_name: str = "sale_count") -> list[Column]:
    """Return the row count, units and revenue aggregates for a group of sales."""
    return [
        F.count("*").alias(count_name),
        F.sum("quantity").alias("units"),
        money_sum().alias("revenue"),
    ]


def rolled_up_measures() -> list[Column]:
    """Roll up :func:`sales_measures` from a finer grain."""
    return [
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]
