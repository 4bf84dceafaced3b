"""Text normalization and tokenization for string matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import TEXT


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def spelling_key(text: Column | str) -> Column:
    """Build a match key by normalizing the Unicode form, case and spacing of ``text``.

    Spark has no NFC normalization, so that step runs in a pandas UDF. Apply to distinct values.
    """

    @F.pandas_udf(TEXT)
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    return F.regexp_replace(normalize_text(normalize_nfc(text)), " {2,}", " ")


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(normalize_text(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
