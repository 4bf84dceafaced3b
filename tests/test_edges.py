"""Boundary value tests with hand-calculated expected results."""

import datetime as dt
from collections import Counter

import pytest

from tests.support import (
    day,
    make_fact,
    money,
    collect_rows,
    make_sale,
    version,
    write_datasets,
)
from tillstar.plans.customers.profiles import user_rfm_scores
from tillstar.plans.dashboard.distributions import (
    order_value_box_plot,
    order_value_histogram,
)
from tillstar.plans.dashboard.rankings import product_abc_classes
from tillstar.plans.dashboard.trends import daily_revenue_anomalies
from tillstar.plans.products.pricing import price_outliers, price_volume_bridge


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on fact rows. Keys 1 to 4 map to products A to D."""

    def run_job(job, facts):
        products = [
            version(key, product_id) for key, product_id in enumerate("ABCD", 1)
        ]
        data_dir = write_datasets(
            tmp_path, stored_facts=facts, stored_products=products
        )
        return collect_rows(job(spark, data_dir))

    return run_job


def test_value_on_iqr_fence_is_not_an_outlier(report):
    # The quartiles are 10 and 20, so the 1.5 * IQR fences are -5 and 35.
    amounts = ["-5.01", -5, 10, 12, 15, 18, 20, 35, "35.01"]
    facts = [make_fact(total_price=amount) for amount in amounts]
    assert report(order_value_box_plot, facts) == Counter(
        [("Kitchenware", 9, 10.0, 15.0, 20.0, money(-5), money(35), 2)]
    )


def test_abc_class_upper_bounds_are_inclusive(report):
    facts = [
        make_fact(product_key=n, total_price=amount)
        for n, amount in enumerate([80, 15, 2.5, 2.5], 1)
    ]
    assert report(product_abc_classes, facts) == Counter(
        [
            ("A", 1, money(80), 0.8, "A"),
            ("B", 2, money(15), 0.95, "B"),
            ("C", 3, money(2.5), 0.975, "C"),
            ("D", 4, money(2.5), 1.0, "C"),
        ]
    )


def test_price_volume_bridge_rounds_half_cent_up(report):
    # The prior quarter's unit price is 5.005.
    facts = [
        make_fact(order_date="2024-03-31", quantity=2, total_price="10.01"),
        make_fact(order_date="2024-04-01", quantity=1, total_price=6),
    ]
    effects = map(money, ["-4.01", "-5.00", "0.99", 0, 0])
    assert report(price_volume_bridge, facts) == Counter(
        [("Kitchenware", day("2024-04-01"), *effects)]
    )


def test_exactly_double_or_half_baseline_is_not_an_anomaly(report):
    latest_revenue = {"Twice": 20, "Over": "20.01", "Half": 5, "Under": "4.99"}
    facts = [
        make_fact(
            city=city,
            order_date=day("2024-01-01") + dt.timedelta(weeks=week),
            total_price=amount,
        )
        for city, revenue in latest_revenue.items()
        for week, amount in enumerate([1, 2, 3, 9, 11, 50, 60, 70, revenue])
    ]
    assert report(daily_revenue_anomalies, facts) == Counter(
        [
            ("Over", day("2024-02-26"), money("20.01"), 10.0, "spike"),
            ("Under", day("2024-02-26"), money("4.99"), 10.0, "drop"),
        ]
    )


def test_exactly_triple_or_one_third_of_median_is_not_an_outlier(spark, tmp_path):
    prices = ["2.99", 3, 8, 10, 27, "27.01"]
    data_dir = write_datasets(
        tmp_path, raw_sales=[make_sale(n, price=p) for n, p in enumerate(prices)]
    )
    assert collect_rows(price_outliers(spark, data_dir)) == Counter(
        [(0, "A", money("2.99"), 9.0, "low"), (5, "A", money("27.01"), 9.0, "high")]
    )


def test_tied_users_get_same_rfm_score(report):
    orders_by_user = {1: (1, 10), 2: (1, 10), 3: (2, 10), 4: (3, 30), 5: (3, 20)}
    facts = [
        make_fact(user, user_id=user, order_date=f"2024-03-0{date}", total_price=amount)
        for user, (date, amount) in orders_by_user.items()
    ]
    assert report(user_rfm_scores, facts) == Counter(
        [
            (1, 2, 1, money(10), 1, 1, 1),
            (2, 2, 1, money(10), 1, 1, 1),
            (3, 1, 1, money(10), 3, 1, 1),
            (4, 0, 1, money(30), 4, 1, 5),
            (5, 0, 1, money(20), 4, 1, 4),
        ]
    )


def test_histogram_bin_includes_lower_bound(report):
    facts = [make_fact(total_price=amount) for amount in ("-0.01", 0, "49.99", 50)]
    assert report(order_value_histogram, facts) == Counter(
        [
            (money(-50), 1, money("-0.01"), 0.25),
            (money(0), 2, money("49.99"), 0.75),
            (money(50), 1, money(50), 1.0),
        ]
    )
