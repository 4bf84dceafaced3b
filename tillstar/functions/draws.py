"""Deterministic random sampling.

Each sample is a hash of a seed, a tag and the row ID. Unlike ``rand``, it is stable across
repartitioning and task retries. Samples with different tags are independent.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class UniformSampler:
    """Generates uniformly distributed values for rows identified by ``row_id``."""

    seed: int
    row_id: Column

    def below(self, tag: str, bound: Column | int) -> Column:
        """Sample an integer from 0 (inclusive) to ``bound`` (exclusive)."""
        seed = F.lit(self.seed).cast("bigint")
        return F.pmod(F.xxhash64(seed, self.row_id, F.lit(tag)), F.lit(bound))

    def integer(self, tag: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer from ``low`` to ``high``, both inclusive."""
        return low + self.below(tag, high - low + 1)

    def choice(self, tag: str, values: Sequence[Column | str | int]) -> Column:
        """Sample one value from a short list. Use structs to keep related fields together."""
        options = F.array(*[F.lit(value) for value in values])
        return F.get(options, self.below(tag, len(values)).cast("int"))

    def date(self, tag: str, start: dt.date, end: dt.date) -> Column:
        """Sample a date from ``start`` (inclusive) to ``end`` (exclusive)."""
        return F.date_add(F.lit(start), self.below(tag, (end - start).days).cast("int"))
