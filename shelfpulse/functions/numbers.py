"""Aggregates and ratios with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    isnull,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)


def row_count() -> Column:
    """Count the rows in a group, aliased as ``row_count``."""
    return count("*").alias("row_count")


def total_qty() -> Column:
    """Sum ``qty`` net of returns, ignoring nulls; the result is null if all values are null."""
    return F.sum("qty").alias("qty")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def growth_rate(amount: Column, base: Column) -> Column:
    """Return the relative change from ``base`` to ``amount``; null if ``base`` is not positive."""
    return safe_ratio(amount, base) - 1


def fingerprint(*columns: str) -> Column:
    """Compute an order-independent 64-bit ``fingerprint`` of a group, including duplicate rows."""
    # xxhash64 skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    # Sum the hashes in 16-bit chunks, which cannot overflow for groups under 2**47 rows.
    sums = [
        F.sum(shiftright(row_hash, shift).bitwiseAND(0xFFFF))
        for shift in (0, 16, 32, 48)
    ]
    return xxhash64(*sums, bit_xor(row_hash)).alias("fingerprint")
