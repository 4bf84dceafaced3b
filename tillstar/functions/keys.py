"""Hash-based surrogate keys that are deterministic across runs and tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_HEX_DIGITS = 15


def content_key(*values: Column) -> Column:
    """Return a non-negative 60-bit hash key for ``values``.

    Each value is encoded as ``<length>:<text>``, or ``N`` if null, and the parts are joined with
    ``|``. The encoding is unambiguous, and any database with MD5 can recompute the key.
    """
    encoded = F.concat_ws(
        "|", *[_length_prefixed(value.cast("string")) for value in values]
    )
    return F.conv(F.substring(F.md5(encoded), 1, _KEY_HEX_DIGITS), 16, 10).cast(
        "bigint"
    )


def row_hash(*columns: str) -> Column:
    """Hash columns to 64 bits. Null flags are included because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])


def _length_prefixed(text: Column) -> Column:
    return F.coalesce(
        F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N")
    )
