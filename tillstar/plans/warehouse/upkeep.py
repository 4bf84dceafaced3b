"""Star schema maintenance: archiving old sales and compacting small files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_literal
from tillstar.operators.dimensions import require_unique_keys
from tillstar.operators.joins import lookup_join
from tillstar.plans.warehouse.star import PRODUCT_KEY, Warehouse, summarise_sales_by_key
from tillstar.scratch import checkpoint
from tillstar.sources.filesystem import Folder
from tillstar.sources.tables import TARGET_FILE_BYTES, PERIOD_COLUMN, new_load_id

_ARCHIVE_JOURNAL_PATH = "_pending/archiving.json"


def move_to_archive(live: Warehouse, archive: Warehouse, cutoff: dt.date) -> None:
    """Archive the facts dated before ``cutoff``, along with the product versions they reference.

    Legitimate duplicate facts are indistinguishable from facts copied twice. The source files and
    a load id are therefore journaled first, and the next run completes an interrupted move before
    starting its own.
    """
    live_folder = Folder(live.spark, live.root)
    for table in (live.products, live.facts, archive.products, archive.facts):
        table.recover()
    if pending_move := live_folder.read_json(_ARCHIVE_JOURNAL_PATH):
        _move_facts(live, archive, **pending_move)
    if files := live.facts.files_where(F.col("order_date") < date_literal(cutoff)):
        move = {
            "files": sorted(files),
            "cutoff": cutoff.isoformat(),
            "load_id": new_load_id(),
        }
        live_folder.write_json(_ARCHIVE_JOURNAL_PATH, move)
        _move_facts(live, archive, **move)
    live_folder.write_json(_ARCHIVE_JOURNAL_PATH, {})

    live_keys = live.facts.read().select(PRODUCT_KEY).distinct()
    unused_keys = checkpoint(
        archive.products.read().select(PRODUCT_KEY).join(live_keys, PRODUCT_KEY, "anti")
    )
    if files := live.products.files_holding(unused_keys):
        live.products.merge(unused_keys, live.products.read().limit(0), files)


def _move_facts(
    live: Warehouse, archive: Warehouse, files: list[str], cutoff: str, load_id: str
) -> None:
    facts = live.facts.read_files(files)
    is_old = (
        F.col("order_date") < date_literal(dt.date.fromisoformat(cutoff))
    ).eqNullSafe(True)
    if not any(load_id in file for file in archive.facts.files()):
        referenced_products = live.products.read().join(
            facts.filter(is_old).select(PRODUCT_KEY).distinct(), PRODUCT_KEY, "semi"
        )
        archived_products = archive.products.read()
        new_products = checkpoint(
            referenced_products.select(*archived_products.columns).exceptAll(
                archived_products
            )
        )
        require_unique_keys(
            archived_products.union(new_products).select(PRODUCT_KEY), PRODUCT_KEY
        )
        archive.products.append(new_products)
        archive.facts.append(facts.filter(is_old), load_id)
    live.facts.exchange(files, facts.filter(~is_old))


def compact_warehouse(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact all tables and return the fact file counts per ``period``, before and after."""

    def count_fact_files(alias: str) -> DataFrame:
        storage_stats = warehouse.facts.recover().storage()
        return checkpoint(
            storage_stats.select(PERIOD_COLUMN, F.col("file_count").alias(alias))
        )

    if not warehouse.facts.exists():
        raise FileNotFoundError(f"there is no star in {warehouse.root}")
    counts_before = count_fact_files("files_before")
    for table in warehouse.tables():
        table.compact(file_bytes)
    return lookup_join(
        counts_before, count_fact_files("files_after"), PERIOD_COLUMN, null_safe=True
    )


def archive_old_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    archive: str | None = None,
    cutoff: dt.date = dt.date(2024, 1, 15),
) -> DataFrame:
    """Archive the sales before ``cutoff`` and summarise live and archived sales by product key.

    The archive is a regular warehouse, by default in the live warehouse's ``archive`` subfolder.
    Product versions referenced only by archived facts are deleted from the live dimension.
    """
    live = Warehouse.starting_from(spark, data_dir, target)
    archive_warehouse = Warehouse(
        spark, archive or f"{live.root}/archive", live.facts.schema
    )
    move_to_archive(live, archive_warehouse, cutoff)
    live_summary, archive_summary = (
        summarise_sales_by_key(
            warehouse.products.read(), warehouse.facts.read()
        ).select(
            F.lit(tier).alias("tier"),
            PRODUCT_KEY,
            "in_dimension",
            "sale_count",
            "units",
            "revenue",
        )
        for tier, warehouse in (("live", live), ("archive", archive_warehouse))
    )
    return live_summary.union(archive_summary)
