"""Tests for job shuffle volume, especially when the dimension is too large to broadcast."""

from hashlib import sha512

from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    make_fact,
    make_catalog_row,
    make_message,
    collect_rows,
    make_sale,
    settings,
    version,
    watching_stages,
    write_datasets,
)
from tillstar.operators import dimensions
from tillstar.plans.customers import recommendations
from tillstar.plans.dashboard.breakdowns import sales_cube
from tillstar.plans.quality.audit import audit_star
from tillstar.plans.warehouse.cycle import load_merge_report
from tillstar.plans.warehouse.incremental import append_new_facts
from tillstar.statements import load_statement

# Allows broadcasting an ID bitmap of a few words, but not a dimension with 100 versions.
LARGE_DIMENSION_CONF = {"spark.sql.autoBroadcastJoinThreshold": "300"}


def filter_shuffle_stages(stages, min_records):
    return [stage for stage in stages if stage.shuffleWriteRecords() >= min_records]


def test_load_cycle_shuffles_facts_once_on_load_and_once_per_refresh(spark, tmp_path):
    sales = [make_sale(n, price=n % 100) for n in range(1400)]
    # Put the amended order in its own monthly partition so the merge rewrites no other facts.
    sales[5] = make_sale(5, order_date="2024-05-01")
    feed = [make_message(1, 0, "amend", 5, price=7)]
    data_dir = write_datasets(
        tmp_path, raw_sales=sales, resent_sales=sales[:3], sales_feed=feed
    )
    with settings(spark, LARGE_DIMENSION_CONF), watching_stages(spark) as stages:
        reports = load_merge_report(spark, data_dir)
    assert_matches_sql(reports, load_statement("load_merge_report"), data_dir)
    assert len(filter_shuffle_stages(stages, 1400)) == 3


def test_count_based_audit_detects_all_duplicates_and_amount_mismatches(
    spark, tmp_path
):
    duplicate_facts = [
        make_fact(64 * copies) for copies in range(1, 6) for _ in range(copies)
    ]
    multi_key_facts = [
        make_fact(order_id, product_key=key)
        for order_id in (-1, None)
        for key in (1, 2, 2, 9)
    ]
    amount_facts = [
        make_fact(None, product_key=key, quantity=quantity, total_price=total)
        for key in (1, 2, 3, None)
        for quantity in (None, 0, 3, -3)
        for total in (None, 0, 30, -30, "30.01", 10**20)
    ]
    data_dir = write_datasets(
        tmp_path,
        stored_facts=duplicate_facts + multi_key_facts + amount_facts,
        stored_products=[
            version(1),
            version(2, price=None),
            version(3, price=0),
            version(4, "B"),
        ],
    )
    assert_matches_sql(
        audit_star(spark, data_dir), load_statement("audit_star"), data_dir
    )


def test_append_shuffles_new_sales_once_without_product_names(spark, tmp_path):
    product_names = [sha512(bytes(n)).hexdigest() for n in range(1000)]
    data_dir = write_datasets(
        tmp_path,
        raw_sales=[
            make_sale(n, product_name=product_names[n % 1000]) for n in range(1400)
        ],
        stored_products=[version(1, name=product_names[0])],
        stored_facts=[make_fact(-1)],
    )
    with settings(spark, LARGE_DIMENSION_CONF), watching_stages(spark) as stages:
        facts = append_new_facts(spark, data_dir)
    assert_matches_sql(facts, load_statement("append_new_facts"), data_dir)
    (shuffle_stage,) = filter_shuffle_stages(stages, 1400)
    assert shuffle_stage.shuffleWriteBytes() < 1400 * 50


def test_append_distinguishes_versions_on_hash_collision(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "row_hash", lambda *columns: F.lit(0))
    data_dir = write_datasets(
        tmp_path,
        raw_sales=[make_sale(1), make_sale(2, price=11)],
        stored_products=[version(1)],
        stored_facts=[make_fact(9)],
    )
    assert_matches_sql(
        append_new_facts(spark, data_dir), load_statement("append_new_facts"), data_dir
    )


def test_cube_rollup_sizes_tasks_by_subtotal_volume(spark, tmp_path):
    facts = [make_fact(n, user_id=64 * n) for n in range(10_000)]
    data_dir = write_datasets(
        tmp_path, stored_facts=facts, stored_products=[version(1)]
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    with settings(spark, small_partition_conf), watching_stages(spark) as stages:
        cube = sales_cube(spark, data_dir)
    assert_matches_sql(cube, load_statement("sales_cube"), data_dir)
    (expand_stage,) = filter_shuffle_stages(stages, 10_001)
    assert expand_stage.numTasks() == 4


def test_recommendation_candidates_shuffle_once_and_can_be_ranked_in_chunks(
    spark, tmp_path, monkeypatch
):
    sales = [
        make_sale(user_id=user, product_id=f"P{(7 * user + n) % 200}")
        for user in range(100)
        for n in range(20)
    ]
    catalog = [make_catalog_row(f"P{n}") for n in range(200)]
    data_dir = write_datasets(tmp_path, raw_sales=sales, product_catalog=catalog)
    recs = recommendations.recommend_products(spark, data_dir)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), watching_stages(spark) as stages:
        unchunked_rows = collect_rows(recs)
    assert len(unchunked_rows) == 1000 and len(filter_shuffle_stages(stages, 1001)) == 1
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_PART", 3)
    assert (
        collect_rows(recommendations.recommend_products(spark, data_dir))
        == unchunked_rows
    )
