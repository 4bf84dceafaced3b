import csv
import datetime as dt
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import day, create_df, money, make_sale, settings
from tillstar.functions.dates import period_start, read_date
from tillstar.functions.draws import UniformSampler
from tillstar.functions.keys import content_key
from tillstar.functions.measures import line_total
from tillstar.functions.text import spelling_key
from tillstar.schemas import SALES_SCHEMA, VERSION_COLUMNS


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_dates_and_returns_null_for_invalid(spark, ansi):
    valid_dates = {
        "2024-02-29": day("2024-02-29"),
        " 2024-2-9\t": day("2024-02-09"),
        "2024-02-09T23:59": day("2024-02-09"),
        "2024-02-09 at\nnoon": day("2024-02-09"),
        "2024-2": day("2024-02-01"),
        "2024": day("2024-01-01"),
    }
    invalid_dates = [
        "2023-02-29",
        "05.01.2024",
        "202401",
        "-2024-01-01",
        "2024-01 x",
        "0000",
        "",
    ]
    expected = {**valid_dates, **dict.fromkeys(invalid_dates), None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, read_date, expected) == expected


def test_read_date_accepts_date_and_timestamp_columns(spark):
    values = [
        F.lit(day("2024-05-06")),
        F.lit("2024-05-06 23:59:59").cast("timestamp_ntz"),
    ]
    assert set(spark.range(1).select(*map(read_date, values)).first()) == {
        day("2024-05-06")
    }


def test_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        period_start(F.col("day"), "fortnight")


def test_line_total_is_exact_at_max_magnitude(spark):
    sales_df = create_df(
        spark, SALES_SCHEMA, [make_sale(price="9999999999.99", quantity=-(2**31))]
    )
    assert sales_df.select(line_total()).first()[0] == money("9999999999.99") * -(2**31)


def test_content_key_is_reproducible_outside_spark(spark):
    sales_df = create_df(
        spark,
        SALES_SCHEMA,
        [make_sale(product_name="Cup\U0001f600", category=None, price="0.5")],
    )
    digest = hashlib.md5("1:A|4:Cup\U0001f600|N|4:0.50".encode()).hexdigest()
    (key,) = sales_df.select(content_key(*map(F.col, VERSION_COLUMNS))).first()
    assert key == int(digest[:15], 16)


def test_content_keys_do_not_collide_on_nulls_or_delimiters(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "N"),
        ("a|1:b", "c"),
        ("a", "b|1:c"),
    ]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(content_key(F.col("x"), F.col("y"))).distinct().count() == len(
        rows
    )


def test_spelling_key_normalizes_unicode_case_and_whitespace_but_keeps_accents(spark):
    expected = {
        " ZE\u0301N   Port ": "zén port",
        "Zen Port": "zen port",
        "": "",
        None: None,
    }
    assert evaluate(spark, spelling_key, expected) == expected


def test_samples_are_uniform_independent_and_within_bounds(spark):
    sampler = UniformSampler(7, F.col("id"))
    start = day("2024-02-28")
    samples_df = spark.range(24_000).select(
        sampler.integer("number", -1, 2),
        sampler.choice("letter", ["a", "b"]),
        sampler.date("day", start, start + dt.timedelta(days=3)),
    )
    counts = Counter(map(tuple, samples_df.collect()))
    days = [start, day("2024-02-29"), day("2024-03-01")]
    assert set(counts) == {
        (n, letter, d) for n in range(-1, 3) for letter in "ab" for d in days
    }
    assert all(870 < count < 1130 for count in counts.values())
