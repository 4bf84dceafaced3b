"""Read and write SQL database tables over parallel JDBC connections."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.scratch import new_scratch_path
from tillstar.session import is_local_mode
from tillstar.sources.filesystem import Folder

SETTING_PREFIX = "spark.tillstar.jdbc."

_MAX_LOAD_ATTEMPTS = 3
_COLUMN_TYPE_PATTERN = re.compile(r"(\w+)\s+((?:[^,(]|\([^)]*\))+)")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and credentials.

    ``connections`` limits how many tasks access the database concurrently. ``truncate`` truncates a
    table instead of dropping it, preserving its indexes and grants. ``column_types`` maps column
    names to SQL types across all tables. ``options`` are passed through to Spark's JDBC source.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    truncate: bool = False
    driver: str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def jdbc_options(self) -> dict[str, str]:
        """Return the JDBC options common to reads and writes."""
        options = {
            name: getattr(self, name) for name in ("url", "user", "password", "driver")
        }
        options |= self.options
        return {name: value for name, value in options.items() if value is not None}


def get_session_database(spark: SparkSession, embedded: bool = True) -> Database:
    """Return the database that the session's ``spark.tillstar.jdbc.*`` settings describe.

    They are ``url``, ``user``, ``password``, ``driver``, ``connections``, ``batchsize``,
    ``truncate`` and ``columnTypes``, as in ``city VARCHAR(200), Price DECIMAL(14,2)``. Any others
    are passed on as they are. If ``embedded``, a local session without a ``url`` gets a new Derby
    database, which opens no port and which only this process can see.
    """
    conf_items = spark.conf.getAll.items()
    settings = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in conf_items
        if name.startswith(SETTING_PREFIX)
    }
    if url := settings.pop("url", None):
        return Database(
            url,
            settings.pop("user", None),
            settings.pop("password", None),
            connections=int(settings.pop("connections", Database.connections)),
            batch_size=int(settings.pop("batchsize", Database.batch_size)),
            truncate=settings.pop("truncate", None) == "true",
            driver=settings.pop("driver", None),
            column_types=dict(
                _COLUMN_TYPE_PATTERN.findall(settings.pop("columnTypes", ""))
            ),
            options=settings,
        )
    if not (embedded and is_local_mode(spark)):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    return get_embedded_database(spark, new_scratch_path(spark, "database"))


def get_embedded_database(spark: SparkSession, local_dir: str) -> Database:
    """Return an embedded Derby database in ``local_dir``, for experimenting in local mode."""
    folder = Folder(spark, local_dir)
    folder.make_folder("logs")
    path = folder.uri.removeprefix("file:")
    # Derby would otherwise write its log to the working directory.
    properties = spark._jvm.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{path}/logs/derby.log")
    return Database(f"jdbc:derby:{path}/data;create=true")


def write_jdbc(df: DataFrame, database: Database, table: str) -> None:
    """Overwrite ``table`` with ``df`` and verify the row count.

    Each task writes in one transaction. If its executor is lost right after the commit, the task
    is retried and inserts duplicates, so the table is reloaded if the row counts do not match.
    """
    writer = (
        df.write.format("jdbc")
        .options(**database.jdbc_options(), dbtable=table, truncate=database.truncate)
        .options(numPartitions=database.connections, batchsize=database.batch_size)
    )
    column_types = database.column_types
    if column_defs := [
        f"{name} {column_types[name]}" for name in df.columns if name in column_types
    ]:
        writer = writer.option("createTableColumnTypes", ", ".join(column_defs))
    expected_count = df.count()
    for _ in range(_MAX_LOAD_ATTEMPTS):
        writer.save(mode="overwrite")
        (actual_count,) = _fetch_one(
            df.sparkSession, database, f"SELECT COUNT(*) AS n FROM {table}"
        )
        if actual_count == expected_count:
            return
    raise RuntimeError(f"{table} holds {actual_count} rows instead of {expected_count}")


def read_jdbc(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read ``table``, range-partitioned on the numeric or date column ``split_by`` if given."""
    options = {
        **database.jdbc_options(),
        "dbtable": table,
        "fetchsize": database.batch_size,
    }
    if split_by:
        bounds_query = (
            f'SELECT MIN("{split_by}") AS lo, MAX("{split_by}") AS hi FROM {table}'
        )
        lower_bound, upper_bound = _fetch_one(spark, database, bounds_query)
        if lower_bound is not None:
            options.update(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=database.connections,
            )
    return spark.read.format("jdbc").options(**options).load()


class Connection:
    """A JDBC connection wrapper for statements that Spark's JDBC source cannot execute."""

    def __init__(self, jdbc_connection):
        self._jdbc = jdbc_connection
        self._catalog = jdbc_connection.getMetaData()

    def execute(self, sql: str) -> None:
        """Execute a single SQL statement."""
        with closing(self._jdbc.createStatement()) as statement:
            statement.execute(sql)

    def drop(self, table: str) -> None:
        """Drop a table or view if it exists."""
        result_set = self._catalog.getTables(*self._address(table), None)
        for table_type in self._values(result_set, "TABLE_TYPE"):
            self.execute(
                f"DROP {table_type if 'VIEW' in table_type else 'TABLE'} {table}"
            )

    def store(self, table: str, query: str) -> None:
        """Create a materialized view from ``query`` on PostgreSQL, or a table elsewhere."""
        match self._catalog.getDatabaseProductName():
            case "PostgreSQL":
                self.execute(f"CREATE MATERIALIZED VIEW {table} AS {query}")
            case "Apache Derby":
                self.execute(f"CREATE TABLE {table} AS {query} WITH NO DATA")
                self.execute(f"INSERT INTO {table} {query}")
            case _:
                self.execute(f"CREATE TABLE {table} AS {query}")

    def indexed_columns(self, table: str) -> list[str]:
        """List a table's indexed columns."""
        result_set = self._catalog.getIndexInfo(*self._address(table), False, True)
        return self._values(result_set, "COLUMN_NAME")

    def index(self, table: str, column: str) -> None:
        """Create an index on ``column`` unless it is already indexed."""
        if column not in self.indexed_columns(table):
            self.execute(f'CREATE INDEX {table}_{column} ON {table} ("{column}")')

    def _address(self, table: str) -> tuple[str, str, str]:
        name = table.upper() if self._catalog.storesUpperCaseIdentifiers() else table
        return self._jdbc.getCatalog(), self._jdbc.getSchema(), name

    @staticmethod
    def _values(result_set, column: str) -> list[str]:
        with closing(result_set):
            return [result_set.getString(column) for _ in iter(result_set.next, False)]


@contextmanager
def connected(spark: SparkSession, database: Database) -> Iterator[Connection]:
    """Open a connection from the Spark driver, using the same connection factory as Spark tasks."""
    jvm = spark._jvm
    sql = jvm.org.apache.spark.sql
    # JDBCOptions requires a table name, even though the connection does not use it.
    settings = jvm.PythonUtils.toScalaMap(
        {**database.jdbc_options(), "dbtable": "none"}
    )
    options = sql.execution.datasources.jdbc.JDBCOptions(settings)
    connection_factory = sql.jdbc.JdbcDialects.get(
        database.url
    ).createConnectionFactory(options)
    with closing(connection_factory.apply(-1)) as connection:
        yield Connection(connection)


def _fetch_one(spark: SparkSession, database: Database, query: str) -> tuple:
    """Run a single-row query in the database and return the row."""
    return (
        spark.read.format("jdbc")
        .options(**database.jdbc_options(), query=query)
        .load()
        .first()
    )
