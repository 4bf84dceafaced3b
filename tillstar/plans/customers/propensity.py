"""Repeat-purchase propensity scoring to identify buyers at risk of churn."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import filter_dated_sales
from tillstar.scratch import checkpoint_with_metrics, spool
from tillstar.sources.datasets import read_dataset

_REGULARISATION = 1e-3
# Round coefficients to mask floating-point noise from nondeterministic gradient aggregation order.
_COEFFICIENT_DIGITS = 6


def predict_repeat_purchases(
    sales: DataFrame, cutoff: dt.date, horizon_days: int = 90
) -> DataFrame:
    """Estimate each buyer's probability of ordering within ``horizon_days`` from ``cutoff``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    by the cutoff. The returned ``bought_again`` is the actual outcome and is not used in training.
    """
    visits = spool(
        filter_dated_sales(sales, "user_id").select("user_id", "order_date").distinct()
    )
    horizon = dt.timedelta(days=horizon_days)
    probability = _fit_logistic_regression(
        _build_buyer_features(visits, cutoff - horizon, horizon), horizon_days
    )
    return _build_buyer_features(visits, cutoff, horizon).select(
        "user_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_buyer_features(
    visits: DataFrame, cutoff: dt.date, horizon: dt.timedelta
) -> DataFrame:
    """Build features and a repeat-purchase label for buyers with a visit before ``cutoff``."""
    order_date = F.col("order_date")
    age_days = F.when(order_date < cutoff, F.datediff(F.lit(cutoff), order_date))
    return (
        visits.filter(order_date < cutoff + horizon)
        .groupBy("user_id")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("visits"),
            F.count_if(age_days <= horizon.days).alias("recent_visits"),
            F.count_if(age_days <= 365).alias("year_visits"),
            F.bool_or(order_date >= cutoff).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _features() -> list[Column]:
    # Expected number of visits since the last one, given the buyer's historical visit rate.
    missed_visits = F.col("recency_days") * F.col("visits") / F.col("tenure_days")
    raw_features = [
        "recency_days",
        "tenure_days",
        "visits",
        "recent_visits",
        "year_visits",
        missed_visits,
    ]
    return [F.log1p(feature) for feature in raw_features]


def _fit_logistic_regression(examples: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return its probability as an expression over the buyer feature columns."""
    label = F.col("bought_again").cast("double").alias("label")
    training, metrics = checkpoint_with_metrics(
        examples.select(
            label, array_to_vector(F.array(*_features())).alias("features")
        ),
        both_outcomes=F.min("label") < F.max("label"),
    )
    if not metrics["both_outcomes"]:
        # Training needs both classes; fall back to a Poisson model of each buyer's visit rate.
        expected_visits = (
            F.col("visits") * horizon_days / (F.col("tenure_days") + horizon_days)
        )
        return 1 - F.exp(-expected_visits)
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(training)
    log_odds = F.lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for feature, coefficient in zip(_features(), model.coefficients.toArray()):
        log_odds += feature * round(float(coefficient), _COEFFICIENT_DIGITS)
    return 1 / (1 + F.exp(-log_odds))


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 4, 2)
) -> DataFrame:
    """Report each buyer's 90-day repeat-purchase probability and the actual outcome."""
    return predict_repeat_purchases(read_dataset(spark, data_dir, "raw_sales"), cutoff)
