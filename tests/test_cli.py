import pytest

from tests.support import collect_rows, settings
from tillstar.cli import main
from tillstar.plans.warehouse.star import Warehouse
from tillstar.sources.jdbc import get_embedded_database, read_jdbc


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    source_dir, landing_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("csv", "zone", "star", "out")
    )
    main(["generate", source_dir, "--count", "300", "--gzip"])
    main(["land", source_dir, landing_dir, "shop", "sales"])
    main(["load", landing_dir, warehouse_dir])
    main(["refresh", warehouse_dir])
    main(["compact", warehouse_dir])
    main(
        [
            "chart",
            warehouse_dir,
            "sale_count",
            "--by",
            "category",
            "--output",
            output_dir,
        ]
    )
    counts = dict(spark.read.parquet(output_dir).collect())
    assert len(counts) == 5 and sum(counts.values()) == 300

    main(
        [
            "sql",
            warehouse_dir,
            "SELECT max_by(ProductName, Price) FROM mv_sales_analytics",
        ]
    )
    assert "Laptop" in capsys.readouterr().out

    main(["run", "top_sellers", warehouse_dir])
    assert "Laptop" in capsys.readouterr().out
    main(["run", "audit_star", warehouse_dir, "--output", str(tmp_path / "audit")])
    assert [
        row.passed for row in spark.read.parquet(str(tmp_path / "audit")).collect()
    ] == [True] * 7

    database = get_embedded_database(spark, str(tmp_path / "database"))
    with settings(spark, {"spark.tillstar.jdbc.url": database.url}):
        main(["publish", warehouse_dir])
    published_df = read_jdbc(spark, database, "mv_sales_analytics")
    assert collect_rows(published_df) == collect_rows(
        Warehouse(spark, warehouse_dir).view.read()
    )


def test_run_accepts_only_known_job_parameters(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "preview_sales",
            awkward_dir,
            "--set",
            "count=7",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 7
    with pytest.raises(SystemExit, match="colour"):
        main(["run", "preview_sales", awkward_dir, "--set", "colour=red"])


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "order_id_gaps                 Find lost orders" in capsys.readouterr().out
