"""Exact integer sets stored as bitmaps of 64-bit words.

Grouping by :func:`word_index` and aggregating with :func:`word_bits` compresses sequential IDs up
to 64-fold before a shuffle, and distributes even a single large set across all tasks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def word_index(value: Column | str) -> Column:
    """Return the index of the word that contains ``value``."""
    return F.shiftright(value, 6)


def word_bits(value: Column) -> Column:
    """Aggregate values with the same word index into a bitmap."""
    return F.bit_or(_bit_mask(value))


def duplicate_bits(value: Column) -> Column:
    """Aggregate values with the same word index into a bitmap of candidate duplicates.

    Parity identifies values that occur twice. If those do not account for the total count, all
    seen bits are returned, so there may be false positives but no false negatives.
    """
    seen_bits = word_bits(value)
    even_count_bits = seen_bits.bitwiseXOR(F.bit_xor(_bit_mask(value)))
    return F.when(
        F.count(value) == F.bit_count(seen_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(seen_bits)


def word_contains(bits: Column, value: Column) -> Column:
    """Check whether the bit for ``value`` is set. A null word is treated as empty."""
    return F.getbit(bits, _bit_position(value)).eqNullSafe(1)


def run_starts(bits: Column) -> Column:
    """Keep the lowest bit of every run of set bits."""
    return bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))


def run_length(bits: Column, position: Column) -> Column:
    """Count the consecutive set bits from ``position`` upwards."""
    digits = F.bin(F.call_function("shiftrightunsigned", bits, position))
    return F.length(digits) - F.length(F.rtrim(digits, F.lit("1")))


def _bit_mask(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_position(value))


def _bit_position(value: Column) -> Column:
    return value.bitwiseAND(WORD_SIZE - 1).cast("int")
