"""The command line. A command that fails ends with an error and a non-zero exit status."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import GRAINS
from tillstar.jobs import discover_jobs
from tillstar.plans.dashboard.charts import MEASURES, Chart, compute_chart
from tillstar.plans.ingest.generate import create_demo_reference_data, generate_sales
from tillstar.plans.ingest.landing import land_files
from tillstar.plans.warehouse.database import publish_star_and_view
from tillstar.plans.warehouse.reload import MATCHES, load_from_zone
from tillstar.plans.warehouse.star import Warehouse
from tillstar.plans.warehouse.upkeep import compact_warehouse
from tillstar.session import build_session
from tillstar.sources.csv_files import write_sales_csv
from tillstar.sources.datasets import read_dataset
from tillstar.sources.jdbc import get_session_database
from tillstar.sources.object_store import StoreSettings
from tillstar.sources.raw_zone import RawZone
from tillstar.sources.tables import TARGET_FILE_BYTES, PERIOD_COLUMN
from tillstar.streaming.runner import Pace

Arguments = argparse.Namespace

# How the text of a job's parameter is read, by the type of the parameter's default.
_PARAMETER_PARSERS = {
    type(None): str,
    str: str,
    int: int,
    dt.date: dt.date.fromisoformat,
    tuple: lambda text: text.split("|"),
    Pace: lambda text: Pace(every=text),
    StoreSettings: StoreSettings,
}


def generate(spark: SparkSession, args: Arguments) -> None:
    """Write generated orders as CSV."""
    if args.lists:
        lists = [
            read_dataset(spark, args.lists, name)
            for name in ("product_catalog", "city_list")
        ]
    else:
        lists = create_demo_reference_data(spark)
    write_sales_csv(
        generate_sales(*lists, args.count, args.seed), args.target, gzip=args.gzip
    )


def land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a source file or folder into the raw zone."""
    zone = RawZone(spark, args.raw_zone, StoreSettings(args.endpoint))
    return land_files(zone, args.source, args.bucket, args.key)


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace the star by the sales in the raw zone."""
    zone = RawZone(spark, args.raw_zone, StoreSettings(args.endpoint))
    load_from_zone(zone, Warehouse(spark, args.warehouse), args.match, args.multiline)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the pre-joined view from the star."""
    Warehouse(spark, args.warehouse).refresh_view()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the star to the database named by spark.tillstar.jdbc.url, and build the view there."""
    star = Warehouse(spark, args.warehouse)
    database = get_session_database(spark, embedded=False)
    publish_star_and_view(star.products.read(), star.facts.read(), database)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files that incremental loads leave behind."""
    return compact_warehouse(
        Warehouse(spark, args.warehouse), args.file_mb << 20
    ).orderBy(PERIOD_COLUMN)


def chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one chart from the pre-joined view."""
    among = {column: values.split("|") for column, values in args.where}
    picked = Chart(
        args.measures, args.by, args.grain, args.start, args.end, among, top=args.top
    )
    answer = compute_chart(Warehouse(spark, args.warehouse).view, picked)
    return answer.orderBy(
        *(["period_start"] if args.grain else []), F.desc(args.measures[0])
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over dim_products, fact_sales and mv_sales_analytics."""
    return Warehouse(spark, args.warehouse).sql(args.query)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a job over a folder of input datasets, or a report over a warehouse."""
    job = discover_jobs()[args.job]
    readers = {
        name: _PARAMETER_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in _PARAMETER_PARSERS
    }
    for name, _ in args.set:
        if name not in readers:
            raise SystemExit(
                f"{args.job} has no parameter {name!r}; it takes {list(readers)}"
            )
    return job(
        spark, args.data_dir, **{name: readers[name](text) for name, text in args.set}
    )


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their arguments."""
    parser = argparse.ArgumentParser(
        prog="tillstar", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that the run command takes.")

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        summary = action.__doc__
        added = commands.add_parser(action.__name__, help=summary, description=summary)
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        if inspect.signature(action).return_annotation is DataFrame:
            added.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return added

    added = command(generate, "target")
    added.add_argument("--count", type=int, default=1_000_000)
    added.add_argument("--seed", type=int, default=0)
    added.add_argument("--gzip", action="store_true", help="compress the files")
    added.add_argument("--lists", help="a folder with product_catalog and city_list")

    endpoint = "the address of an S3-compatible store"
    command(land, "source", "raw_zone", "bucket", "key").add_argument(
        "--endpoint", help=endpoint
    )

    added = command(load, "raw_zone", "warehouse")
    added.add_argument("--endpoint", help=endpoint)
    added.add_argument("--match", choices=MATCHES, default="version")
    added.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )

    for action in (refresh, publish):
        command(action, "warehouse")
    command(compact, "warehouse").add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )

    added = command(chart, "warehouse")
    added.add_argument("measures", nargs="+", choices=list(MEASURES))
    added.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    added.add_argument("--grain", choices=GRAINS)
    added.add_argument("--start", type=dt.date.fromisoformat)
    added.add_argument(
        "--end", type=dt.date.fromisoformat, help="the first day left out"
    )
    added.add_argument("--top", type=int)
    _add_key_value_option(
        added, "--where", "a column and its allowed values, separated by |"
    )

    command(sql, "warehouse", "query")

    added = command(run)
    added.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    added.add_argument("data_dir")
    _add_key_value_option(
        added, "--set", "a parameter of the job, such as target=/data/warehouse"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, description: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=description,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.action(build_session(args.master, dict(args.conf)), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)
