"""Tests for the ML jobs: holdout accuracy, temporal data leakage, and edge-case input."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    make_catalog_row,
    collect_rows,
    run_sql,
    make_sale,
    sample_dir,
)
from tillstar.functions.dates import read_date
from tillstar.plans.customers.propensity import (
    predict_repeat_purchases,
    repeat_purchase_scores,
)
from tillstar.plans.customers.recommendations import recommend_products, recommendations
from tillstar.plans.customers.segments import segment_buyers, user_segments
from tillstar.plans.products.forecast import forecast_demand, forecast_category_units
from tillstar.plans.products.journeys import product_journey_rank
from tillstar.plans.products.naming import (
    categorise_uncategorised,
    fill_missing_categories,
)
from tillstar.schemas import CATALOG_SCHEMA, SALES_SCHEMA
from tillstar.sources.datasets import read_dataset
from tillstar.statements import load_statement

CUTOFF = day("2025-04-02")
FORECAST_START = day("2025-06-03")


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def orders(data_dir):
    columns, rows = run_sql(load_statement("enrich_sales"), data_dir)
    return pd.DataFrame(rows, columns=columns).dropna(subset="order_date")


def read_sales_before(spark, data_dir, cutoff):
    sales = read_dataset(spark, data_dir, "raw_sales")
    return sales.where(read_date(F.col("order_date")) < cutoff).repartition(3)


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, orders):
    result = forecast_category_units(spark, data_dir)
    forecasts = result.toPandas()
    sales = orders[orders.quantity > 0]
    daily_units = sales.groupby(["category", "order_date"]).quantity.sum().to_dict()
    assert (
        len(forecasts)
        == 28 * sales[sales.order_date < FORECAST_START].category.nunique()
    )
    for category, date, actual, naive, _ in forecasts.itertuples(index=False):
        baseline_date = FORECAST_START + dt.timedelta(
            days=(date - FORECAST_START).days % 7 - 7
        )
        assert actual == daily_units.get((category, date), 0)
        assert naive == daily_units.get((category, baseline_date), 0)
    errors = (
        forecasts[["forecast_units", "naive_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.9 * errors.naive_units
    assert (forecasts.forecast_units >= 0).all()
    train_only_result = forecast_demand(
        read_sales_before(spark, data_dir, FORECAST_START), FORECAST_START
    )
    assert collect_rows(train_only_result.drop("actual_units")) == collect_rows(
        result.drop("actual_units")
    )


def test_forecast_preserves_weekly_seasonality_despite_outlier(spark):
    history = [
        FORECAST_START - dt.timedelta(days=days_ago) for days_ago in range(1, 365)
    ]
    sales = [
        make_sale(order_date=str(date))
        for date in history
        for _ in range(2 + date.weekday())
    ]
    spike = [make_sale(order_date=str(history[40]))] * 1000
    for row in forecast_demand(
        create_df(spark, SALES_SCHEMA, sales + spike), FORECAST_START
    ).collect():
        assert row.forecast_units == pytest.approx(
            2 + row.order_date.weekday(), rel=0.1
        )


def test_forecast_trains_on_full_sales_history(spark):
    def get_peak_forecast(old_weekday):
        recent_dates = [
            FORECAST_START - dt.timedelta(days=days_ago) for days_ago in range(1, 57)
        ]
        old_dates = [
            FORECAST_START - dt.timedelta(days=days_ago)
            for days_ago in range(750, 1100)
        ]
        order_dates = (
            recent_dates * 3
            + [date for date in old_dates if date.weekday() == old_weekday] * 3
        )
        sales = create_df(
            spark,
            SALES_SCHEMA,
            [make_sale(order_date=str(date)) for date in order_dates],
        )
        return (
            forecast_demand(sales, FORECAST_START)
            .orderBy(F.desc("forecast_units"))
            .first()
        )

    assert [get_peak_forecast(weekday).order_date.weekday() for weekday in (0, 4)] == [
        0,
        4,
    ]


def test_repeat_purchase_scores_beat_recency_baseline_and_are_calibrated(
    spark, data_dir, orders
):
    result = repeat_purchase_scores(spark, data_dir)
    users = result.toPandas().set_index("user_id")
    last_order_dates = (
        orders[orders.order_date < CUTOFF].groupby("user_id").order_date.max()
    )
    assert (
        users.recency_days.to_dict()
        == last_order_dates.map(lambda d: (CUTOFF - d).days).to_dict()
    )
    holdout_user_ids = orders[
        orders.order_date.between(CUTOFF, day("2025-06-30"))
    ].user_id
    assert (users.bought_again == users.index.isin(holdout_user_ids)).all()
    recency_auc = area_under_curve(-users.recency_days, users.bought_again)
    assert area_under_curve(users.probability, users.bought_again) > recency_auc
    assert users.probability.mean() == pytest.approx(users.bought_again.mean(), abs=0.1)
    train_only_result = predict_repeat_purchases(
        read_sales_before(spark, data_dir, CUTOFF), CUTOFF
    )
    assert collect_rows(train_only_result.drop("bought_again")) == collect_rows(
        result.drop("bought_again")
    )


def test_segments_are_compact_ordered_by_revenue_and_deterministic(spark, data_dir):
    result = user_segments(spark, data_dir)
    users = result.toPandas()
    log_features = np.log1p(
        users[["recency_days", "active_days", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        distances[users.index, users.segment].sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )
    repartitioned = read_dataset(spark, data_dir, "stored_facts").repartition(5)
    assert collect_rows(segment_buyers(repartitioned)) == collect_rows(result)


def test_recommendations_beat_popularity_baseline(spark, data_dir, orders):
    catalog = read_dataset(spark, data_dir, "product_catalog")
    catalog_ids = {row.product_id for row in catalog.collect()}
    purchases = orders[orders.product_id.isin(catalog_ids)].dropna(subset="user_id")
    train_purchases = purchases[purchases.order_date < CUTOFF]
    train_products = train_purchases.groupby("user_id").product_id.agg(set)
    holdout_products = (
        purchases[purchases.order_date >= CUTOFF].groupby("user_id").product_id.agg(set)
    )
    buyer_counts = train_purchases.groupby("product_id").user_id.nunique()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    result = recommend_products(spark, data_dir)
    recs_by_user = result.toPandas().sort_values("place").groupby("user_id")
    assert set(recs_by_user.groups) == set(train_products.index)
    hits = best_seller_hits = 0
    for user, recs in recs_by_user:
        assert (
            list(recs.place) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.product_id) & (catalog_ids - train_products[user])) == 10
        relevant_products = holdout_products.get(user, set())
        hits += len(relevant_products & set(recs.product_id))
        baseline_recs = [
            product for product in best_sellers if product not in train_products[user]
        ]
        best_seller_hits += len(relevant_products & set(baseline_recs[:10]))
    assert hits > 1.1 * best_seller_hits
    train_only_result = recommendations(
        read_sales_before(spark, data_dir, CUTOFF), catalog, CUTOFF
    )
    assert collect_rows(train_only_result) == collect_rows(result)


def test_recommends_only_unpurchased_products_when_few_remain(spark):
    catalog = create_df(
        spark, CATALOG_SCHEMA, [make_catalog_row(f"P{n:02}") for n in range(14)]
    )
    sales = [make_sale(n, product_id=f"P{n:02}") for n in range(12)] + [
        make_sale(user_id=2, product_id="?")
    ]
    recs = recommendations(create_df(spark, SALES_SCHEMA, sales), catalog, CUTOFF)
    assert sorted(recs.drop("score").collect()) == [(1, 1, "P12"), (1, 2, "P13")]


def test_category_predictions_meet_minimum_holdout_accuracy(spark, data_dir):
    predictions = fill_missing_categories(spark, data_dir).toPandas()
    _, expected_counts = run_sql(
        """SELECT product_name, count(*) FROM raw_sales
           WHERE category IS NULL AND product_name IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    assert sorted(zip(predictions.product_name, predictions.sale_count)) == sorted(
        expected_counts
    )
    labeled = predictions.dropna(subset="listed_category")
    assert (labeled.predicted_category == labeled.listed_category).mean() >= 0.6


def test_category_prediction_excludes_own_catalog_entry_from_training(spark):
    products = [
        ("Red Kettle", "Kitchen"),
        ("Pan", "Kitchen"),
        ("Spade", "Garden"),
        ("Kite", "Toys"),
    ]
    catalog = create_df(
        spark,
        CATALOG_SCHEMA,
        [make_catalog_row(name, name, category) for name, category in products],
    )
    sales = [
        make_sale(product_name=name, category=None)
        for name in ("Kite", " SPADE xl", "")
    ]
    result = categorise_uncategorised(create_df(spark, SALES_SCHEMA, sales), catalog)
    assert sorted(result.collect()) == [
        ("", 1, None, "Kitchen"),
        (" SPADE xl", 1, None, "Garden"),
        ("Kite", 1, "Toys", "Kitchen"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        forecast_category_units,
        repeat_purchase_scores,
        user_segments,
        recommend_products,
        fill_missing_categories,
        product_journey_rank,
    ],
)
def test_predictions_are_non_null_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, job
):
    predictions = job(spark, awkward_dir).toPandas().iloc[:, -1]
    assert len(predictions) and predictions.notna().all()
    assert job(spark, empty_dir).isEmpty()
