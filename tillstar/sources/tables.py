"""Tables backed by plain Parquet directories, with overwrite, append and merge support.

Spark's commit protocol protects a write from executor loss, but not from an application failure
mid-commit. Each change is therefore written to a staging directory and recorded in a manifest. The
superseded files are then moved to ``_retired`` and the staged files are moved into the table.
:meth:`Table.recover` completes these moves after a failure. Concurrent writers are not supported.

Each table's schema and partition layout are stored in ``_tables`` so jobs can detect a mismatch.
"""

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from posixpath import dirname

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillstar.functions.dates import date_literal, period_start
from tillstar.operators.joins import PartitionSpec, lookup_join
from tillstar.schemas import DATE, struct_of, rename_fields
from tillstar.sources.filesystem import Folder

PERIOD_COLUMN = "period"
TARGET_FILE_BYTES = 128 << 20

_CONCURRENT_MOVES = 16
# Compact a partition only if its file count drops to at most this fraction of the current count.
_COMPACTION_THRESHOLD = 0.75

# Start dates of calendar periods; None represents rows with a null date.
Periods = Collection[dt.date | None]
# Data file paths relative to the table directory.
Files = Collection[str]


class UnfinishedWriteError(RuntimeError):
    """A write to the table is in progress, or was interrupted and has not been rerun."""


class TableMismatchError(ValueError):
    """Stored data does not match the expected schema or partition layout."""


@dataclass(frozen=True)
class DateLayout:
    """Partitioning by calendar period of ``column``, with each file sorted by that column."""

    column: str
    grain: str = "month"

    def period(self) -> Column:
        """Return the start date of each row's period, used as the partition value."""
        return period_start(F.col(self.column), self.grain)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by period into well-sized partitions, splitting skewed periods."""
        return (
            df.withColumn(PERIOD_COLUMN, self.period())
            .hint("rebalance", PERIOD_COLUMN)
            .drop(PERIOD_COLUMN)
        )

    def gathering(self, fanout: float = 1) -> PartitionSpec:
        """Return a spec that folds :meth:`gather` into a join with about ``fanout`` matches per row."""
        return PartitionSpec(F.unix_date(self.period()), fanout)


def require_columns(spark: SparkSession, path: str, columns: Iterable[str]) -> None:
    """Raise if the Parquet files at ``path`` lack a column, which Spark would read as nulls."""
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing := [name for name in columns if name.lower() not in actual_columns]:
        raise TableMismatchError(f"{path} lacks the columns {', '.join(missing)}")


class Table:
    """A Parquet table stored at ``<root>/<name>``.

    ``column_mapping`` maps columns of ``schema`` to their physical names where these differ. Any
    ``optional_columns`` missing from the input are written as nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        layout: DateLayout | None = None,
        column_mapping: Mapping[str, str] | None = None,
        optional_columns: Collection[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.layout = layout
        self._folder = Folder(spark, root)
        self._stored_names = {
            name: (column_mapping or {}).get(name, name) for name in schema.names
        }
        self._optional = set(optional_columns)
        self._stage = f"_pending/{name}"
        self._note = f"_pending/{name}.json"
        self._record = f"_tables/{name}.json"
        self.path = f"{self._folder.uri}/{name}"
        self._stage_path = f"{self._folder.uri}/{self._stage}"

    def as_stored(self) -> "Table":
        """Return the table with the layout and any extra columns from its stored metadata."""
        metadata = self._folder.read_json(self._record)
        if not metadata or metadata == self._description():
            return self
        if not self._description()["columns"].items() <= metadata["columns"].items():
            raise TableMismatchError(
                f"{self.path} has the columns {metadata['columns']}"
            )
        schema = StructType.fromDDL(
            ", ".join(map(" ".join, metadata["columns"].items()))
        )
        layout = metadata["layout"] and DateLayout(**metadata["layout"])
        extra_columns = set(schema.names) - set(self.schema.names)
        root = self._folder.uri
        return Table(
            self.spark,
            root,
            self.name,
            schema,
            layout,
            self._stored_names,
            extra_columns,
        )

    def exists(self) -> bool:
        """Return whether the table exists. A table with an unfinished overwrite counts as missing."""
        return (
            self._folder.exists(self.name) and self._pending().get("step") != "replace"
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan().drop(PERIOD_COLUMN)

    def read_between(self, start: dt.date | None, end: dt.date | None) -> DataFrame:
        """Read from ``start`` (inclusive) to ``end`` (exclusive), with partition pruning."""
        df = self._scan()
        date_col = F.col(self.layout.column)
        lower_bound = date_literal(start)
        upper_bound = date_literal(end)
        if start is not None:
            first_period = period_start(lower_bound, self.layout.grain)
            df = df.filter(
                (F.col(PERIOD_COLUMN) >= first_period) & (date_col >= lower_bound)
            )
        if end is not None:
            df = df.filter(
                (F.col(PERIOD_COLUMN) < upper_bound) & (date_col < upper_bound)
            )
        return df.drop(PERIOD_COLUMN)

    def read_days(self, days: Periods) -> DataFrame:
        """Read the rows for the given days."""
        date_array = F.array(*map(date_literal, days)).cast("array<date>")
        periods = F.transform(
            date_array, lambda day: period_start(day, self.layout.grain)
        )
        partition_filter = (
            F.array_contains(periods, F.col(PERIOD_COLUMN))
            | F.col(PERIOD_COLUMN).isNull()
        )
        return (
            self._scan()
            .filter(partition_filter & _date_in_filter(self.layout.column, days))
            .drop(PERIOD_COLUMN)
        )

    def read_files(self, files: Files) -> DataFrame:
        """Read the rows in the given files."""
        return self._scan(files=files).drop(PERIOD_COLUMN)

    def read_marking(self, load_id: str | None, flag_column: str) -> DataFrame:
        """Read all rows, adding a ``flag_column`` that is true for rows written by ``load_id``."""
        is_from_load = (
            F.col("_metadata.file_name").startswith(load_id)
            if load_id
            else F.lit(False)
        )
        return self._scan(is_from_load.alias(flag_column)).drop(PERIOD_COLUMN)

    def files(self) -> dict[str, int]:
        """Map each data file's relative path to its size in bytes, oldest first."""
        listing_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        file_stats = listing_df.select(
            "modificationTime", self._file(), "length"
        ).collect()
        return {file: size for _, file, size in sorted(file_stats)}

    def files_where(self, condition: Column) -> Files:
        """Return the files containing at least one row that matches ``condition``."""
        return collect_distinct_values(
            self._scan(self._file()).filter(condition), "_file"
        )

    def files_holding(self, keys_df: DataFrame) -> Files:
        """Return the files containing a row that matches ``keys_df`` on all of its columns.

        The scan is pruned by partition and by integer key range, so no stored rows are read when
        all keys fall outside the existing partitions or key ranges.
        """
        if not self._folder.children(self.name):
            return set()
        stored_df = self._scan(self._file())
        if self.layout and self.layout.column in keys_df.columns:
            periods = collect_distinct_values(
                keys_df.select(self.layout.period().alias(PERIOD_COLUMN)), PERIOD_COLUMN
            )
            stored_df = stored_df.filter(_date_in_filter(PERIOD_COLUMN, periods))
        if isinstance(keys_df.schema[0].dataType, IntegralType):
            stored_df = stored_df.filter(_key_range_filter(keys_df, keys_df.columns[0]))
        return collect_distinct_values(
            lookup_join(stored_df, keys_df, keys_df.columns, "semi", null_safe=True),
            "_file",
        )

    def replace(self, df: DataFrame, gathered: bool = False) -> "Table":
        """Overwrite the whole table with ``df``, which must not be read from this table.

        Set ``gathered`` to skip the shuffle if ``df`` is already partitioned by the table's layout.
        """
        self._folder.require_only(self.name, f"{PERIOD_COLUMN}=*", "*part-*.parquet")
        writer = self._writer(df, gathered)
        self._set_pending({"step": "replace"})
        writer.parquet(self.path)
        self._folder.write_json(self._record, self._description())
        self._set_pending({})
        return self

    def append(
        self, df: DataFrame, load_id: str | None = None, gathered: bool = False
    ) -> str:
        """Append ``df`` atomically and return the load ID that prefixes the new file names."""
        return self.exchange((), df, load_id, gathered)

    def exchange(
        self,
        files: Files,
        df: DataFrame,
        load_id: str | None = None,
        gathered: bool = False,
    ) -> str:
        """Retire ``files`` and add ``df``, which may be read from this table, in a single commit."""
        load_id = load_id or new_load_id()
        self._require_readable()
        self._writer(df, gathered).parquet(self._stage_path)
        self._set_pending(
            {"step": "exchange", "load_id": load_id, "retired": sorted(files)}
        )
        self.recover()
        return load_id

    def merge(
        self, keys_df: DataFrame, df: DataFrame, files: Files | None = None
    ) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, and insert ``df``.

        Only files containing deleted rows are rewritten. Pass them as ``files`` if already known.
        """
        files = self.files_holding(keys_df) if files is None else files
        df = self._conformed(df)
        if files:
            unmatched_df = lookup_join(
                self.read_files(files), keys_df, keys_df.columns, "anti", null_safe=True
            )
            df = unmatched_df.unionByName(df)
        self.exchange(files, df)

    def storage(self) -> DataFrame:
        """Return row, file and byte counts per partition, or for the whole table if unpartitioned."""
        partition_columns = [PERIOD_COLUMN] if self.layout else []
        df = self._scan(F.col("_metadata.file_path"), F.col("_metadata.file_size"))
        return (
            df.groupBy(*partition_columns, "file_path", "file_size")
            .count()
            .groupBy(*partition_columns)
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.sum("file_size").alias("size_bytes"),
            )
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files up to ``file_bytes`` in partitions that meet the compaction threshold.

        Each partition is copied to staging and then overwritten, so all of its files are replaced.
        Compacted files are smaller than their combined inputs, so another pass may be worthwhile.
        """
        while file_groups := _plan_compaction_groups(
            self.recover().files(), file_bytes
        ):
            plan_df = self.spark.createDataFrame(
                list(file_groups.items()), "_file string, _group int"
            )
            df = self._scan(self._file(), files=file_groups).drop(PERIOD_COLUMN)
            staged_df = lookup_join(df, plan_df, "_file").drop("_file")
            staged_df.write.parquet(self._stage_path, "overwrite")
            self._set_pending(
                {"step": "compact", "groups": max(file_groups.values()) + 1}
            )

    def recover(self) -> "Table":
        """Commit any staged change and create the table if it is missing. Call before writing."""
        if not self._folder.exists(self.name):
            self._folder.write_json(self._record, self._description())
            self._folder.make_folder(self.name)
        match self._pending():
            case {"step": "exchange", "load_id": load_id, "retired": retired_files}:
                self._move(retired_files, self.name, f"_retired/{self.name}/{load_id}")
                self._move(self._staged_files(), self._stage, self.name, f"{load_id}-")
            case {"step": "compact", "groups": num_groups}:
                staged_df = self.spark.read.parquet(self._stage_path).repartitionById(
                    num_groups, "_group"
                )
                writer = self._writer(staged_df, gathered=True)
                writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
            case _:
                return self
        self._set_pending({})
        return self

    def _scan(self, *extra_columns: Column, files: Files | None = None) -> DataFrame:
        self._require_readable()
        schema = rename_fields(self.schema, self._stored_names)
        columns = [
            F.col(stored_name).alias(name)
            for name, stored_name in self._stored_names.items()
        ]
        if self.layout:
            schema = struct_of(schema, **{PERIOD_COLUMN: DATE})
            columns = [*columns, PERIOD_COLUMN]
        stored_df = self.spark.read.schema(schema).parquet(self.path)
        if files is not None:
            stored_df = stored_df.filter(self._file().isin(list(files)))
        return stored_df.select(*columns, *extra_columns)

    def _file(self) -> Column:
        """Return each row's source file path, relative to the table directory."""
        depth = 2 if self.layout else 1
        return F.substring_index("_metadata.file_path", "/", -depth).alias("_file")

    def _conformed(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(
            dict.fromkeys(self._optional - set(df.columns), F.lit(None))
        )
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _writer(self, df: DataFrame, gathered: bool = False) -> DataFrameWriter:
        df = self._conformed(df)
        if self.layout:
            df = df if gathered else self.layout.gather(df)
            df = df.withColumn(PERIOD_COLUMN, self.layout.period())
            df = df.sortWithinPartitions(PERIOD_COLUMN, self.layout.column)
        writer = df.withColumnsRenamed(self._stored_names).write.mode("overwrite")
        writer = writer.options(partitionOverwriteMode="static", compression="zstd")
        return writer.partitionBy(PERIOD_COLUMN) if self.layout else writer

    def _staged_files(self) -> Files:
        entries = self._folder.children(self._stage)
        if not self.layout:
            return entries
        listings = (
            (entry, self._folder.children(f"{self._stage}/{entry}"))
            for entry in entries
        )
        return [
            f"{partition}/{name}" for partition, names in listings for name in names
        ]

    def _move(self, files: Files, source: str, target: str, prefix: str = "") -> None:
        """Move files between directories, skipping any already moved by an interrupted run."""

        def move_file(file: str) -> None:
            partition, sep, name = file.rpartition("/")
            if self._folder.exists(f"{source}/{file}"):
                self._folder.move(
                    f"{source}/{file}", f"{target}/{partition}{sep}{prefix}{name}"
                )

        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, files))

    def _description(self) -> dict:
        columns = {field.name: field.dataType.simpleString() for field in self.schema}
        return {"columns": columns, "layout": self.layout and asdict(self.layout)}

    def _pending(self) -> dict:
        return self._folder.read_json(self._note)

    def _set_pending(self, manifest: dict) -> None:
        self._folder.write_json(self._note, manifest)

    def _require_readable(self) -> None:
        if self._pending():
            raise UnfinishedWriteError(
                f"the last write to {self.path} has not finished"
            )
        metadata = self._folder.read_json(self._record)
        if metadata and metadata != self._description():
            raise TableMismatchError(f"{self.path} is stored as {json.dumps(metadata)}")
        if (
            not metadata
            and self._folder.exists(self.name)
            and self._folder.children(self.name)
        ):
            require_columns(self.spark, self.path, self._stored_names.values())


def new_load_id() -> str:
    """Generate a unique ID for the files written by one commit."""
    return f"load-{uuid.uuid4().hex}"


def collect_distinct_values(df: DataFrame, column: str) -> set:
    """Collect distinct values to the driver. Meant for bounded sets: days, periods or files."""
    return {value for (value,) in df.select(column).distinct().collect()}


def _date_in_filter(column: str, days: Periods) -> Column:
    date_filter = F.col(column).isin(
        [date_literal(day) for day in days if day is not None]
    )
    return date_filter | F.col(column).isNull() if None in days else date_filter


def _key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate that covers integer keys with at most 47 tight ranges."""
    key = F.col(column)
    distance_from_max = keys_df.agg(F.max(key)).scalar().cast("decimal(20,0)") - key
    # Most changes affect recent keys, so the ranges get narrower towards the maximum key.
    bucketed_df = keys_df.select(key, F.ceil(F.log1p(distance_from_max)).alias("_band"))
    ranges = bucketed_df.groupBy("_band").agg(F.min(key), F.max(key)).collect()
    predicates = (
        key.isNull() if low is None else key.between(low, high)
        for _, low, high in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def _plan_compaction_groups(
    file_sizes: Mapping[str, int], file_bytes: int
) -> dict[str, int]:
    """Map files to group IDs, one per output file, keeping files of similar age together."""
    group_bytes = Counter()
    group_counts = Counter()
    assignments = {}
    for file, size in file_sizes.items():
        partition = dirname(file)
        if not group_counts[partition] or group_bytes[partition] + size > file_bytes:
            group_counts[partition], group_bytes[partition] = (
                group_counts[partition] + 1,
                0,
            )
        group_bytes[partition] += size
        assignments[file] = partition, group_counts[partition]
    file_counts = Counter(map(dirname, file_sizes))
    group_ids = {}
    return {
        file: group_ids.setdefault((partition, group), len(group_ids))
        for file, (partition, group) in assignments.items()
        if group_counts[partition] <= _COMPACTION_THRESHOLD * file_counts[partition]
    }
