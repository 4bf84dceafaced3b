import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    day,
    make_message,
    collect_rows,
    stopping_at,
    write_datasets,
)
from tillstar.cli import main
from tillstar.plans.warehouse.star import Warehouse
from tillstar.sources.tables import Table, TableMismatchError
from tillstar.statements import load_statement
from tillstar.streaming.alerts import stream_price_alerts, stream_quick_cancellations
from tillstar.streaming.orders import (
    stream_hourly_revenue,
    stream_net_revenue,
    stream_star_upsert,
)
from tillstar.streaming.runner import Pace
from tillstar.streaming.sessions import stream_shopping_sessions
from tillstar.streaming.uploads import stream_csv_ingest

TWO_TABLE_JOBS = [
    stream_csv_ingest,
    stream_star_upsert,
    stream_net_revenue,
    stream_shopping_sessions,
]
SINGLE_TABLE_JOBS = [
    stream_hourly_revenue,
    stream_price_alerts,
    stream_quick_cancellations,
]


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Return a function that adds one half of the shuffled messages and uploads to the input."""

    def read_shuffled(name):
        rows = pq.read_table(Path(awkward_dir, f"{name}.parquet")).to_pylist()
        return random.Random(8).sample(rows, len(rows))

    def write_batch(batch_index):
        datasets = {
            name: read_shuffled(name)[batch_index::2]
            for name in ("sales_feed", "csv_uploads")
        }
        return write_datasets(tmp_path / "input", **datasets)

    write_datasets(tmp_path / "input", product_catalog=read_shuffled("product_catalog"))
    return write_batch


@pytest.mark.parametrize("job", TWO_TABLE_JOBS)
def test_recovers_from_failure_between_table_writes(spark, deliver, tmp_path, job):
    output_dir = str(tmp_path / "output")
    job(spark, deliver(0), output_dir)
    data_dir = deliver(1)
    with stopping_at(Table, "exchange", 2):
        job(spark, data_dir, output_dir)
    assert_matches_sql(
        job(spark, data_dir, output_dir), load_statement(job.__name__), data_dir
    )


@pytest.mark.parametrize("job", TWO_TABLE_JOBS + SINGLE_TABLE_JOBS)
def test_batch_replay_is_idempotent(spark, deliver, tmp_path, job):
    output_dir = tmp_path / "output"
    options = Pace(files_per_batch=1)
    deliver(0)
    data_dir = deliver(1)
    job(spark, data_dir, str(output_dir), options)
    # Delete the second batch's commit file so Spark treats it as incomplete and replays it.
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
        commit_file.unlink()
    assert_matches_sql(
        job(spark, data_dir, str(output_dir), options),
        load_statement(job.__name__),
        data_dir,
    )


def test_running_stream_picks_up_new_files(spark, deliver, tmp_path):
    job_args = spark, deliver(0), str(tmp_path / "output"), Pace(every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_hourly_revenue, *job_args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data_dir = deliver(1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        future.result(), load_statement("stream_hourly_revenue"), data_dir
    )


def run_incremental_batches(spark, tmp_path, job, *batches, **options):
    for batch in batches:
        data_dir = write_datasets(tmp_path / "input", sales_feed=batch)
        result = job(spark, data_dir, str(tmp_path / "output"), **options)
    return result


def test_late_order_merges_two_sessions(spark, tmp_path):
    first_batch = [
        make_message(1, -20, "new", 1),
        make_message(2, 40, "new", 2),
        make_message(3, 71, "new", 3),
    ]
    late_batch = [make_message(4, 10, "new", 4, product_id="B"), first_batch[0]]
    sessions = run_incremental_batches(
        spark, tmp_path, stream_shopping_sessions, first_batch, late_batch
    )
    assert collect_rows(sessions.select("message_count", "product_count")) == Counter(
        [(3, 2), (1, 1)]
    )


def test_corrections_update_revenue_and_are_not_reverted_by_late_original(
    spark, tmp_path
):
    first_batch = [make_message(1, 0, "new", 1), make_message(3, 9, "cancel", 2)]
    second_batch = [
        make_message(4, 5, "amend", 1, order_date="2024-07-01"),
        make_message(2, 0, "new", 2),
    ]
    daily_revenue = run_incremental_batches(
        spark, tmp_path, stream_net_revenue, first_batch, second_batch
    )
    assert collect_rows(daily_revenue.select("order_date", "order_count")) == Counter(
        [(day("2024-07-01"), 1)]
    )


@pytest.mark.parametrize(
    ("job", "rows"), [(stream_hourly_revenue, 3), (stream_quick_cancellations, 1)]
)
def test_quarantines_only_messages_exceeding_max_delay(spark, tmp_path, job, rows):
    first_batch = [
        make_message(1, 0, "new", 1),
        make_message(2, 9000, "new", 2),
        make_message(3, 9000, "cancel", 3),
    ]
    on_time = [make_message(4, 8950, "new", 3), first_batch[1]]
    too_late = [make_message(5, 30, "cancel", 1), make_message(6, 600, "new", 6)]
    result = run_incremental_batches(
        spark, tmp_path, job, first_batch, on_time + too_late, max_delay="1 day"
    )
    assert result.count() == rows
    (late_data_dir,) = (tmp_path / "output").glob("*_too_late")
    assert sorted(
        row.message_id for row in spark.read.parquet(str(late_data_dir)).collect()
    ) == [5, 6]


def test_compaction_between_batches_preserves_message_ids_and_partition_grain(
    spark, tmp_path
):
    order_batches = [
        [make_message(n, n, "new", n, order_date=f"2024-03-0{n + 4}")] for n in (1, 2)
    ]
    run_incremental_batches(
        spark, tmp_path, stream_star_upsert, *order_batches, grain="week"
    )
    main(["compact", str(tmp_path / "output")])
    (file,) = Warehouse(spark, str(tmp_path / "output")).facts.files()
    assert file.startswith("period=2024-03-04/")
    facts = run_incremental_batches(
        spark, tmp_path, stream_star_upsert, [make_message(3, 3, "amend", 1)]
    )
    assert collect_rows(facts.select("order_id", "message_id")) == Counter(
        [(1, 3), (2, 2)]
    )
    with pytest.raises(TableMismatchError):
        stream_star_upsert(
            spark, str(tmp_path / "input"), str(tmp_path / "output"), grain="month"
        )


def test_extends_open_session_without_rereading_earlier_messages(spark, tmp_path):
    first_batch = [
        make_message(n, 30 * n, "new", n, product_id=f"P{n % 5}") for n in range(700)
    ]
    run_incremental_batches(spark, tmp_path, stream_shopping_sessions, first_batch)
    for file in (tmp_path / "output/seen_messages").glob("period=2025-06-30/*.parquet"):
        file.write_text("deliberately damaged for the test")
    second_batch = [
        make_message(700, 21_000, "new", 700, product_id="P1"),
        make_message(701, 21_010, "new", 701),
    ]
    with stopping_at(Table, "append"):
        run_incremental_batches(spark, tmp_path, stream_shopping_sessions, second_batch)
    sessions = run_incremental_batches(
        spark, tmp_path, stream_shopping_sessions, second_batch
    )
    assert sessions.select("message_count", "product_count", "revenue").collect() == [
        (702, 6, 7020)
    ]
