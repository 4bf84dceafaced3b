from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    list_data_files,
    day,
    make_fact,
    create_df,
    make_message,
    get_query_plan,
    collect_rows,
    make_sale,
    stopping_at,
    version,
    write_datasets,
)
from tillstar.functions import keys
from tillstar.operators.dimensions import KeyCollisionError
from tillstar.plans.dashboard.rankings import top_sellers
from tillstar.plans.dashboard.summaries import stratified_sales_sample
from tillstar.plans.quality.audit import audit_star
from tillstar.plans.quality.cleaning import (
    conform_sales_text,
    conform_text,
    dedupe_orders,
)
from tillstar.plans.quality.validation import validate_sales
from tillstar.plans.warehouse import cycle, incremental, repair, upkeep, view
from tillstar.plans.warehouse.star import Warehouse, dim_products, fact_sales
from tillstar.schemas import FACTS_SCHEMA, SALES_SCHEMA
from tillstar.sources.datasets import read_dataset
from tillstar.sources.filesystem import Folder
from tillstar.sources.tables import Table, TableMismatchError
from tillstar.statements import load_statement

EDGE_CASES = [
    make_sale(1, price=40, quantity=2),
    make_sale(2, price=35),
    make_sale(3, price=40),
    make_sale(
        4, product_id="B", category=None, price=5, quantity=10, order_date="2024-02-30"
    ),
    make_sale(5, product_id=None, price=20),
    make_sale(6, product_id="C", price=2_000_000_000, quantity=2),
    *[make_sale(7, product_id="D", price=None, quantity=3)] * 2,
]


def test_facts_are_built_without_join_or_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_query_plan(
        fact_sales(read_dataset(spark, awkward_dir, "raw_sales"))
    )


def test_key_collision_aborts_rekey_before_writing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "_KEY_HEX_DIGITS", 1)
    products = [version(n, price=n) for n in range(17)]
    data_dir = write_datasets(
        tmp_path, stored_products=products, stored_facts=[make_fact()]
    )
    with pytest.raises(KeyCollisionError):
        repair.rekey_star(spark, data_dir, str(tmp_path / "star"))
    assert not Warehouse(spark, str(tmp_path / "star")).tables()


def test_new_keys_do_not_collide_with_existing_or_orphaned_keys(spark, tmp_path):
    sales = [make_sale(1, product_id="X"), make_sale(2, product_id="Y")]
    used_keys = [
        row.product_key
        for row in dim_products(create_df(spark, SALES_SCHEMA, sales)).collect()
    ]
    data_dir = write_datasets(
        tmp_path,
        raw_sales=sales,
        stored_products=[version(used_keys[0])],
        stored_facts=[make_fact(9, product_key=used_keys[1])],
    )
    facts_df = incremental.append_new_facts(spark, data_dir)
    expected = Counter([(1, "X"), (2, "Y"), (9, None)])
    assert collect_rows(facts_df.select("order_id", "product_id")) == expected
    assert not {row.product_key for row in facts_df.filter("is_new").collect()} & set(
        used_keys
    )


def test_interrupted_append_recovers_without_duplicates_or_data_loss(
    spark, awkward_dir, tmp_path
):
    expected = collect_rows(
        incremental.append_new_facts(spark, awkward_dir).drop("is_new")
    )
    with stopping_at(Folder, "move", 4):
        incremental.append_new_facts(spark, awkward_dir, str(tmp_path))
    facts_df = incremental.append_new_facts(spark, awkward_dir, str(tmp_path))
    assert collect_rows(facts_df.drop("is_new")) == expected
    assert facts_df.filter("is_new").isEmpty()


def test_repeated_upsert_preserves_surrogate_keys(spark, awkward_dir, tmp_path):
    first_rows = incremental.upsert_product_dimension(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    rerun_df = incremental.upsert_product_dimension(spark, awkward_dir, str(tmp_path))
    assert collect_rows(rerun_df) == Counter(
        (*row[:4], row.product_key, row.product_key) for row in first_rows
    )


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    incremental.merge_feed_into_facts(spark, awkward_dir, str(tmp_path))
    rerun_df = incremental.merge_feed_into_facts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, load_statement("merge_feed_into_facts"), awkward_dir)


def test_refresh_clears_emptied_partitions_and_skips_unchanged_ones(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path,
        stored_products=[version(1)],
        stored_facts=[make_fact(n, order_date=f"2024-0{n}-15") for n in (1, 2, 3)],
        sales_feed=[
            make_message(1, 0, "cancel", 1),
            make_message(2, 0, "amend", 2, order_date="2024-04-02"),
        ],
    )
    table = view.store_view(spark, data_dir, str(tmp_path / "star"))
    files_before = list_data_files(tmp_path / "star" / table.name)
    view.refresh_changed_months(spark, data_dir, str(tmp_path / "star"))
    assert collect_rows(
        table.read().select("order_id", "order_date", "product_name")
    ) == Counter([(2, day("2024-04-02"), "Kettle"), (3, day("2024-03-15"), "Kettle")])
    (unchanged_file,) = files_before & list_data_files(tmp_path / "star" / table.name)
    assert unchanged_file.startswith("period=2024-03-01")


def test_repaired_facts_are_written_to_warehouse(spark, awkward_dir, tmp_path):
    repaired_df = repair.repair_fanned_out_facts(spark, awkward_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).facts.read()
    assert collect_rows(stored_df) == collect_rows(
        repaired_df.select(*FACTS_SCHEMA.names)
    )


def test_accepted_and_quarantined_rows_reconcile_with_source(
    spark, awkward_dir, tmp_path
):
    quarantined_df = validate_sales(spark, awkward_dir, str(tmp_path)).drop("reasons")
    accepted_df = spark.read.parquet(str(tmp_path / "validated_sales/verdict=accepted"))
    source_df = read_dataset(spark, awkward_dir, "raw_sales")
    assert collect_rows(accepted_df.drop("reasons")) + collect_rows(
        quarantined_df
    ) == collect_rows(source_df)


def test_rows_with_null_order_id_are_quarantined(spark, awkward_dir, tmp_path):
    dedupe_orders(spark, awkward_dir, str(tmp_path))
    expected_df = read_dataset(spark, awkward_dir, "raw_sales").filter(
        "order_id IS NULL"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "sales_without_order_id"))
    assert collect_rows(quarantined_df) == collect_rows(expected_df)


def test_conform_text_is_idempotent(spark, awkward_dir):
    conformed_df = conform_sales_text(spark, awkward_dir)
    reference_dfs = [
        read_dataset(spark, awkward_dir, name)
        for name in ("product_catalog", "city_list")
    ]
    assert collect_rows(
        conform_text(conformed_df.select(*SALES_SCHEMA.names), *reference_dfs)
    ) == collect_rows(conformed_df)


def test_refreshed_view_reflects_merged_facts(spark, awkward_dir, tmp_path):
    facts_df = incremental.merge_feed_into_facts(spark, awkward_dir, str(tmp_path))
    view_df = view.refresh_analytics_view(spark, awkward_dir, str(tmp_path))
    assert collect_rows(view_df) == collect_rows(facts_df.select(*view_df.columns))
    assert view.stale_view_months(spark, str(tmp_path)).isEmpty()
    sample_df = stratified_sales_sample(spark, str(tmp_path))
    assert (
        Counter()
        < collect_rows(sample_df.select(*view_df.columns))
        <= collect_rows(view_df)
    )


@pytest.mark.parametrize("call", [2, 3])
def test_in_place_rekey_recovers_from_interruption(
    spark, awkward_dir, empty_dir, tmp_path, call
):
    warehouse = Warehouse.starting_from(spark, awkward_dir, str(tmp_path))
    rows_before = collect_rows(warehouse.facts_with_versions().drop("product_key"))
    with stopping_at(Table, "exchange", call):
        repair.rekey_star(spark, empty_dir, str(tmp_path))
    repair.rekey_star(spark, empty_dir, str(tmp_path))
    assert (
        collect_rows(warehouse.facts_with_versions().drop("product_key")) == rows_before
    )
    assert collect_rows(warehouse.products.read()) == collect_rows(
        dim_products(warehouse.products.read())
    )


def test_missing_column_raises_table_mismatch_error(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, stored_facts=[make_fact()], raw_sales=[make_sale()], sales_feed=[]
    )
    for name in ("stored_products", "resent_sales"):
        spark.range(1).toDF("product_key").write.parquet(f"{data_dir}/{name}.parquet")
    for job in (top_sellers, cycle.load_merge_report):
        with pytest.raises(TableMismatchError, match="product_name"):
            job(spark, data_dir)


@pytest.mark.parametrize(
    "call", [2, 3, 4], ids=["versions copied", "facts copied", "facts removed"]
)
def test_interrupted_archiving_recovers_and_preserves_archived_rows(
    spark, tmp_path, call
):
    old_fact = make_fact(1, product_key=1, order_date="2024-01-14")
    data_dir = write_datasets(
        tmp_path,
        stored_products=[version(key, price=key) for key in (1, 2, 3)],
        stored_facts=[
            old_fact,
            old_fact,
            make_fact(2, product_key=2, order_date="2024-01-15"),
        ],
    )
    target = str(tmp_path / "star")
    with stopping_at(Table, "exchange", call):
        upkeep.archive_old_sales(spark, data_dir, target)
    Warehouse(spark, target).facts.append(create_df(spark, FACTS_SCHEMA, [old_fact]))
    tiers_df = upkeep.archive_old_sales(spark, data_dir, target).drop(
        "units", "revenue"
    )
    expected = [("archive", 1, True, 3), ("live", 2, True, 1), ("live", 3, True, 0)]
    assert collect_rows(tiers_df) == Counter(expected)
