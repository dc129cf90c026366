"""Best-selling product lines, read from the line and month roll-up.

Lines with a null name or quantity are excluded, and ties are broken by name in ascending order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from shelfpulse.functions.dates import PERIOD_KEYS, in_periods
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.rollups.targets import BY_LINE_MONTH

# Default (year, month) used to select the best seller that the social jobs track.
DEFAULT_PERIOD = (2019, 12)


def best_lines(line_months: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` best-selling lines for each month."""
    ranked = top_n_per_group(
        _filter_rankable_lines(line_months), PERIOD_KEYS, _best_seller_order(), top_n
    )
    return ranked.select("year", "month", "rank", "line", "qty")


def best_line(line_months: DataFrame, period: tuple[int, int]) -> DataFrame:
    """Return the roll-up row for a month's best-selling line, or no rows if nothing sold."""
    year, month = period
    in_period = (col("year") == year) & (col("month") == month)
    return (
        _filter_rankable_lines(line_months)
        .filter(in_period)
        .orderBy(_best_seller_order())
        .limit(1)
    )


def best_line_of_sales(sales: DataFrame, period: tuple[int, int]) -> DataFrame:
    """Compute ``best_line`` from sale records, aggregating only the given month."""
    return best_line(
        BY_LINE_MONTH.of_sales(sales.filter(in_periods("sold_at", [period]))), period
    )


def get_line_name(best_seller: DataFrame) -> str | None:
    """Return the line name from a ``best_line`` result, or None if it is empty."""
    row = best_seller.first()
    return row.line if row else None


def _filter_rankable_lines(line_months: DataFrame) -> DataFrame:
    return line_months.filter(
        "line IS NOT NULL AND year IS NOT NULL AND qty IS NOT NULL"
    )


def _best_seller_order() -> list[Column]:
    return [desc("qty"), asc("line")]
