import pytest

from tests.support import (
    list_data_files,
    day,
    make_fact,
    create_df,
    get_query_plan,
    stopping_at,
    watching_plans,
)
from tillstar.schemas import BIGINT, FACTS_SCHEMA, struct_of
from tillstar.sources.filesystem import Folder
from tillstar.sources.tables import (
    DateLayout,
    Table,
    TableMismatchError,
    UnfinishedWriteError,
)

STORED_ORDER_DATES = {
    1: "2024-01-31",
    2: "2024-02-01",
    3: "2024-02-29",
    4: "2024-03-01",
    5: None,
}


def facts(spark, order_dates):
    return create_df(
        spark,
        FACTS_SCHEMA,
        [
            make_fact(order_id, order_date=date)
            for order_id, date in order_dates.items()
        ],
    )


def collect_order_ids(df):
    return sorted(row.order_id for row in df.collect())


def merge_sample_changes(table):
    """Empty the January and null-date partitions, update February, and insert April and May."""
    keys = table.spark.createDataFrame([(1,), (2,), (5,), (6,), (7,)], "order_id long")
    table.merge(
        keys, facts(table.spark, {2: "2024-02-10", 6: "2024-04-01", 7: "2024-05-01"})
    )


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = Table(
        spark, str(tmp_path), "facts", FACTS_SCHEMA, DateLayout("order_date")
    )
    return monthly_table.replace(facts(spark, STORED_ORDER_DATES))


def test_replace_removes_stale_partitions(spark, table):
    assert collect_order_ids(table.replace(facts(spark, {9: "2024-02-02"})).read()) == [
        9
    ]


def test_date_range_read_prunes_partitions(table, tmp_path):
    for name in list_data_files(tmp_path / "facts"):
        if not name.startswith("period=2024-02"):
            (tmp_path / "facts" / name).write_text("deliberately damaged for the test")
    df = table.read_between(day("2024-02-02"), day("2024-03-01"))
    assert collect_order_ids(df) == [3]
    assert "GreaterThanOrEqual(order_date,2024-02-02)" in get_query_plan(df)


def test_merge_does_not_rewrite_unaffected_partitions(table, tmp_path):
    files_before = list_data_files(tmp_path / "facts")
    merge_sample_changes(table)
    assert collect_order_ids(table.read()) == [2, 3, 4, 6, 7]
    unchanged_files = files_before & list_data_files(tmp_path / "facts")
    assert {name.split("/")[0] for name in unchanged_files} == {"period=2024-03-01"}


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(Table, "recover", 1), (Folder, "move", 2), (Folder, "write_text", 2)],
    ids=["before applying", "between two files", "before noting the end"],
)
def test_recovery_completes_interrupted_merge(table, owner, method, call):
    with stopping_at(owner, method, call):
        merge_sample_changes(table)
    with pytest.raises(UnfinishedWriteError):
        table.read()
    assert collect_order_ids(table.recover().read()) == [2, 3, 4, 6, 7]


def test_merge_interrupted_during_staging_leaves_table_unchanged(table):
    with stopping_at(Folder, "write_text"):
        merge_sample_changes(table)
    assert collect_order_ids(table.recover().read()) == list(STORED_ORDER_DATES)


def test_merge_can_correct_mistyped_ancient_date(spark, table):
    keys = spark.createDataFrame([(1,)], "order_id long")
    for date in ("0024-01-31", "2024-01-30"):
        table.merge(keys, facts(spark, {1: date}))
        assert table.read().filter("order_id = 1").select("order_date").collect() == [
            (day(date),)
        ]


def test_read_fails_after_interrupted_replace(spark, table):
    with stopping_at(Folder, "write_text", 2):
        table.replace(facts(spark, STORED_ORDER_DATES))
    assert not table.exists()
    with pytest.raises(UnfinishedWriteError):
        table.recover().read()


@pytest.mark.parametrize("layout", [None, DateLayout("order_date", "year")])
def test_compaction_merges_appended_files(spark, tmp_path, layout):
    table = Table(spark, str(tmp_path), "facts", FACTS_SCHEMA, layout).recover()
    load_ids = [
        table.append(facts(spark, {order_id: "2024-01-01"})) for order_id in range(3)
    ]
    assert collect_order_ids(
        table.read_marking(load_ids[1], "marked").filter("marked")
    ) == [1]
    assert table.storage().first().file_count == 3
    table.compact()
    assert table.storage().first().file_count == 1
    assert collect_order_ids(table.read()) == [0, 1, 2]


def test_compaction_skips_compacted_partitions_and_recovers_from_interruption(
    spark, table, tmp_path
):
    table.append(facts(spark, {6: "2024-02-02", 7: None}))
    files_before = list_data_files(tmp_path / "facts")
    with stopping_at(Folder, "write_text", 2):
        table.compact()
    table.compact()
    files_after = list_data_files(tmp_path / "facts")
    assert collect_order_ids(table.read()) == [*range(1, 8)] and len(files_after) == 4
    assert {name[7:14] for name in files_before & files_after} == {"2024-01", "2024-03"}
    table.compact()
    assert list_data_files(tmp_path / "facts") == files_after


def test_compaction_uses_target_file_size(spark, tmp_path):
    numbers = spark.range(80_000, numPartitions=8).selectExpr("xxhash64(id) AS number")
    table = Table(spark, str(tmp_path), "numbers", numbers.schema).replace(numbers)
    table.compact(file_bytes=200_000)
    assert len(table.files()) == 4 and table.read().distinct().count() == 80_000


def test_merge_rewrites_only_files_with_matched_rows_in_one_write(
    spark, table, tmp_path
):
    load_id = table.append(facts(spark, {6: "2024-02-02", 7: "2024-02-03"}))
    files_before, writes = set(table.files()), []
    with watching_plans(spark, writes.append):
        table.merge(
            spark.createDataFrame([(6,)], "order_id long"),
            facts(spark, {6: "2024-02-04"}),
        )
    (retired_file,) = files_before - set(table.files())
    assert len(writes) == 1 and load_id in retired_file
    assert collect_order_ids(table.read()) == [*range(1, 8)]
    assert [
        name.endswith(retired_file) for name in list_data_files(tmp_path / "_retired")
    ] == [True]


def test_key_lookup_skips_files_using_min_max_statistics(spark, table, tmp_path):
    (february_file,) = (tmp_path / "facts").glob("period=2024-02*/*.parquet")
    content = february_file.read_bytes()
    # Deliberately corrupt the row data so only the Parquet footer stays readable.
    february_file.write_bytes(content[:4] + bytes(40) + content[44:])
    february_file.with_name(f".{february_file.name}.crc").unlink()
    keys = spark.createDataFrame([(1,), (5,), (6,)], "order_id long")
    assert len(table.files_holding(keys)) == 2


def test_key_lookup_finds_null_and_extreme_keys(spark, table):
    table.append(
        facts(
            spark, {None: "2020-01-01", 2**63 - 1: "2020-02-01", -(2**63): "2020-03-01"}
        )
    )
    keys = spark.createDataFrame([(None,), (2**63 - 1,), (-(2**63),)], "order_id long")
    assert len(table.files_holding(keys)) == 3


def test_rejects_mismatched_schema_or_partition_grain(spark, table, tmp_path):
    weekly_table = Table(
        spark, str(tmp_path), "facts", FACTS_SCHEMA, DateLayout("order_date", "week")
    )
    wider_table = Table(
        spark,
        str(tmp_path),
        "facts",
        struct_of(FACTS_SCHEMA, extra=BIGINT),
        table.layout,
    )
    for action in (
        weekly_table.read,
        wider_table.read,
        wider_table.as_stored,
        lambda: weekly_table.append(table.read()),
    ):
        with pytest.raises(TableMismatchError):
            action()
    assert weekly_table.as_stored().layout == table.layout
