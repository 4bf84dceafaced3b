"""JDBC tests against an embedded Derby database, which runs in the Spark JVM and opens no port."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from tests.support import create_df, collect_rows, settings, version
from tillstar.schemas import PRODUCTS_SCHEMA
from tillstar.sources.jdbc import (
    get_embedded_database,
    read_jdbc,
    write_jdbc,
    get_session_database,
)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return get_embedded_database(spark, str(tmp_path_factory.mktemp("database")))


@pytest.fixture
def products(spark):
    rows = [
        version(-1, name="岚" * 40_000),
        version(2**62, None, "", None, "9999999999.99"),
    ]
    return create_df(spark, PRODUCTS_SCHEMA, [*rows, *rows, version(None, price=None)])


def test_overwrites_table_and_reads_it_in_parallel(spark, database, products):
    write_jdbc(create_df(spark, PRODUCTS_SCHEMA, [version(5)]), database, "products")
    write_jdbc(products, database, "products")
    stored_df = read_jdbc(spark, database, "products", split_by="product_key")
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert collect_rows(stored_df) == collect_rows(products)


def test_reloads_table_when_task_retries_duplicate_rows(spark, database, products):
    writer_class = type(products.write)
    original_save = writer_class.save
    extra_modes = ["append"]

    def duplicate_first_save(writer, mode):
        original_save(writer, mode=mode)
        if extra_modes:
            original_save(writer, mode=extra_modes.pop())

    with patch.object(writer_class, "save", duplicate_first_save):
        write_jdbc(products, database, "retried")
    assert collect_rows(read_jdbc(spark, database, "retried")) == collect_rows(products)


def test_failed_write_raises(database, products):
    with pytest.raises(Exception, match="SYS"):
        write_jdbc(products, database, "sys.products")


def test_reads_database_settings_from_session_config(spark):
    # The URL and password are dummy test values.
    conf = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "password": "made-up",
        "truncate": "true",
    }
    with settings(
        spark, {f"spark.tillstar.jdbc.{name}": value for name, value in conf.items()}
    ):
        database = get_session_database(spark)
    assert (database.url, database.password, database.truncate) == (
        conf["url"],
        "made-up",
        True,
    )
    assert "made-up" not in repr(database)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_session_database(spark, embedded=False)
