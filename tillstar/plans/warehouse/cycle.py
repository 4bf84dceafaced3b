"""End-to-end warehouse pipeline: initial load, change feed merge and dashboard reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.dashboard.breakdowns import aggregate_sales_by
from tillstar.plans.dashboard.rankings import top_sellers
from tillstar.plans.quality.audit import audit_star
from tillstar.plans.warehouse.changes import get_latest_messages
from tillstar.plans.warehouse.incremental import apply_order_changes
from tillstar.plans.warehouse.reload import load_star
from tillstar.plans.warehouse.star import Warehouse
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset
from tillstar.sources.tables import Table


def build_dashboard_reports(warehouse: Warehouse) -> DataFrame:
    """Build the grand total, the monthly and category breakdowns, and three top-10 rankings."""
    view = warehouse.view.read()
    measures = ("sale_count", "units", "revenue")
    breakdowns = {
        "total": aggregate_sales_by(view, []).withColumn(
            "label", F.lit(None).cast("string")
        ),
        "month": aggregate_sales_by(
            view, [F.date_format("order_date", "yyyy-MM").alias("label")]
        ),
        "category": aggregate_sales_by(view, [F.col("category").alias("label")]),
    }
    reports = [
        df.select(F.lit(name).alias("report"), "label", *measures)
        for name, df in breakdowns.items()
    ]
    rankings = top_sellers(warehouse.spark, warehouse.root).select(
        "list_name", "label", *measures
    )
    return reduce(DataFrame.union, [*reports, rankings])


def finalise_stage(warehouse: Warehouse, stage: str) -> DataFrame:
    """Refresh the view, write ``audit_<stage>`` and ``reports_<stage>``, and return the reports."""
    spark, root = warehouse.spark, warehouse.root

    def write_and_read_back(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, root, f"{name}_{stage}", df.schema).replace(df).read()

    warehouse.refresh_view()
    write_and_read_back("audit", audit_star(spark, root))
    return write_and_read_back("reports", build_dashboard_reports(warehouse)).select(
        F.lit(stage).alias("stage"), "*"
    )


def load_merge_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load both extracts, then merge the feed. Refresh, audit and report after each stage."""
    dataset_names = ("raw_sales", "resent_sales", "sales_feed")
    raw_sales, resent_sales, feed = (
        read_dataset(spark, data_dir, name) for name in dataset_names
    )
    warehouse = Warehouse(spark, target)
    load_star(raw_sales.union(resent_sales), warehouse)
    initial_reports = finalise_stage(warehouse, "loaded")
    apply_order_changes(warehouse, checkpoint(get_latest_messages(feed)))
    return initial_reports.union(finalise_stage(warehouse, "merged"))
