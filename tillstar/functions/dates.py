"""Order date parsing and truncation to calendar periods."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")
ALL_TIME = "all"

# Matches yyyy, yyyy-M or yyyy-M-d, the last optionally followed by a time. Spark's cast alone also
# accepts signed and longer years, so it would parse 202301 as a year.
_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"


def read_date(value: Column) -> Column:
    """Parse a string, date or timestamp as a date. Invalid input returns null and never raises."""
    text = value.cast("string")
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal. Plain ``lit`` fails on years before 1000, which typos can produce."""
    return F.lit(day and day.isoformat()).cast("date")


def period_start(day: Column, grain: str) -> Column:
    """Return the first day of the calendar period containing ``day``. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = day.cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def truncate_to_grains(day: Column, grains: Sequence[str]) -> Column:
    """Return a ``(grain, period_start)`` struct per grain. The start is null for ``ALL_TIME``."""

    def build_period_struct(grain: str) -> Column:
        start = date_literal(None) if grain == ALL_TIME else period_start(day, grain)
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    return F.array(*map(build_period_struct, grains))


def month_number(day: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)
