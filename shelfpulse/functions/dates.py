"""Date and time expressions for timestamps without a time zone (``timestamp_ntz``)."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    hour,
    lit,
    make_date,
    make_dt_interval,
    to_date,
    unix_date,
    when,
)

# (year, month); both are None for rows with a null timestamp.
Period = tuple[int | None, int | None]

PERIOD_KEYS = ("year", "month")
EPOCH = date(1970, 1, 1)

# Above this many range predicates, per-row evaluation costs more than file skipping saves.
_MAX_RANGES = 64


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def add_months(day: date, months: int) -> date:
    """Add ``months`` months to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def in_time_range(time_col: str, start: date, end: date) -> Column:
    """Check whether ``time_col`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(time_col) >= start_of_day(start)) & (col(time_col) < start_of_day(end))


def in_periods(time_col: str, periods: Collection[Period]) -> Column:
    """Check whether ``time_col`` falls in any of the periods.

    Consecutive months are merged into range predicates, which allow file skipping, unlike a
    filter on ``year()``.
    """
    months = {year * 12 + month - 1 for year, month in periods if year is not None}
    starts = sorted(month for month in months if month - 1 not in months)
    ends = sorted(month + 1 for month in months if month + 1 not in months)
    if len(starts) <= _MAX_RANGES:
        predicates = [
            (col(time_col) >= _month_start(start)) & (col(time_col) < _month_start(end))
            for start, end in zip(starts, ends)
        ]
    else:
        predicates = [
            (F.year(time_col) * 12 + F.month(time_col) - 1).isin(sorted(months))
        ]
    if (None, None) in periods:
        predicates.append(col(time_col).isNull())
    return reduce(or_, predicates, lit(False))


def _month_start(months_since_year_zero: int) -> Column:
    year, month = divmod(months_since_year_zero, 12)
    return make_date(lit(year), lit(month + 1), lit(1)).cast("timestamp_ntz")


def with_period(df: DataFrame, time_col: str = "sold_at") -> DataFrame:
    """Add ``year`` and ``month`` columns from ``time_col``; both are null for a null timestamp."""
    return df.withColumns({"year": F.year(time_col), "month": F.month(time_col)})


def month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into a sequential month index."""
    return col("year") * 12 + col("month")


def period_isin(periods: Collection[Period]) -> Column:
    """Check whether the ``year`` and ``month`` columns match any of the periods; never null."""
    month_indices = sorted(
        year * 12 + month for year, month in periods if year is not None
    )
    return when(col("year").isNull(), (None, None) in periods).otherwise(
        month_index().isin(month_indices)
    )


def months_since(start: date, time_col: str) -> Column:
    """Count calendar months from ``start`` to ``time_col``; negative for earlier months."""
    return (F.year(time_col) - start.year) * 12 + F.month(time_col) - start.month


def days_since(start: date, time_col: str) -> Column:
    """Count calendar days from ``start`` to the date of ``time_col``."""
    return unix_date(to_date(time_col)) - (start - EPOCH).days


def days_between(start_col: str, end_col: str) -> Column:
    """Count calendar days from ``start_col`` to ``end_col``, ignoring the time of day."""
    return datediff(to_date(end_col), to_date(start_col))


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` value to exact seconds since the Unix epoch."""
    return seconds_between(start_of_day(EPOCH), timestamp)
