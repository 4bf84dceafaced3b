"""Bounded samples for fitting models."""

import math

from pyspark.sql import Column, DataFrame


def sample_bottom_k(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest values of ``hash_col``, a 64-bit hash.

    Hashes far above the expected cutoff are filtered out during the scan. Otherwise every partition
    would emit ``size`` rows, and the total would grow with the table.
    """
    fraction = (math.sqrt(size) + 6) ** 2 / max(df.count(), 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(size)
    )
