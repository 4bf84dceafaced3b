from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    day,
    make_fact,
    get_query_plan,
    collect_rows,
    watching_plans,
    write_datasets,
)
from tillstar.plans.dashboard import breakdowns, rankings
from tillstar.plans.dashboard.breakdowns import city_quarter_pivot, sales_totals
from tillstar.plans.dashboard.charts import Chart, compute_chart
from tillstar.plans.warehouse.view import store_view
from tillstar.statements import load_statement


def test_filtered_chart_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    chart = Chart(
        ["user_count", "smallest_sale"],
        ["category"],
        grain="week",
        start=day("2024-01-03"),
        end=day("2024-03-06"),
        among={"city": ["Quorvale", ""]},
        between={"quantity": (1, 5)},
        having={"smallest_sale": (None, 20)},
    )
    result_df = compute_chart(store_view(spark, awkward_dir), chart)
    sql = f"""
        SELECT date_trunc('week', order_date)::DATE AS period_start, category,
               count(DISTINCT user_id) AS user_count, min(total_price) AS smallest_sale
        FROM ({load_statement("stored_sales")})
        WHERE order_date >= '2024-01-03' AND order_date < '2024-03-06'
          AND city IN ('Quorvale', '') AND quantity BETWEEN 1 AND 5
        GROUP BY ALL HAVING smallest_sale <= 20
    """
    assert_matches_sql(result_df, sql, awkward_dir)
    plan = get_query_plan(result_df)
    assert (
        "PartitionFilters" in plan and "In(city" in plan and "ProductName" not in plan
    )


@pytest.mark.parametrize(
    "picks",
    [
        {"measures": []},
        {"measures": ["profit"]},
        {"measures": ["units"], "group_by": ["colour"]},
        {"measures": ["units"], "grain": "hour"},
        {"measures": ["units"], "top": 3},
        {"measures": ["units"], "having": {"revenue": (0, None)}},
    ],
)
def test_rejects_invalid_chart_options(picks):
    with pytest.raises(ValueError):
        Chart(**picks)


def test_reports_scan_once_and_prune_columns(spark, awkward_dir):
    totals_plan, pivot_plan = (
        get_query_plan(job(spark, awkward_dir))
        for job in (sales_totals, city_quarter_pivot)
    )
    assert totals_plan.count("ReadSchema") == 1 and "city" not in totals_plan
    assert "IsNotNull(order_date)" in pivot_plan and "user_id" not in pivot_plan


def test_top_n_is_applied_after_having_filter(spark, tmp_path):
    monthly_sales = {"Big": (5, 5), "Mixed": (4, 1), "Small": (1, 1), "Tiny": (1, 0)}
    facts = [
        make_fact(city=city, order_date=f"2024-0{month}-10")
        for city, counts in monthly_sales.items()
        for month, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    view = store_view(
        spark, write_datasets(tmp_path, stored_facts=facts, stored_products=[])
    )
    options = {
        "measures": ["sale_count"],
        "group_by": ["city"],
        "having": {"sale_count": (None, 2)},
    }
    assert collect_rows(compute_chart(view, Chart(**options, top=1))) == Counter(
        [("Small", 2)]
    )
    monthly_df = compute_chart(view, Chart(**options, grain="month", top=1))
    assert collect_rows(monthly_df) == Counter([(day("2024-02-01"), "Mixed", 1)])


def test_cube_scans_facts_once_and_aggregates_before_expand(
    spark, awkward_dir, as_if_large
):
    plans = []
    with watching_plans(spark, plans.append):
        breakdowns.sales_cube(spark, awkward_dir)
    (plan,) = plans
    assert plan.count("total_price:decimal") == 1
    assert plan.index(") HashAggregate") < plan.index(") Expand")


@pytest.mark.parametrize(
    "job",
    [
        breakdowns.sales_by_product,
        breakdowns.sales_by_city_category,
        rankings.top_sellers,
        rankings.product_abc_classes,
    ],
)
def test_facts_are_aggregated_before_join(spark, awkward_dir, as_if_large, job):
    plans = []
    with watching_plans(spark, plans.append):
        plans.append(get_query_plan(job(spark, awkward_dir)))
    assert plans[0].index(") HashAggregate") < plans[0].index(") Exchange")
