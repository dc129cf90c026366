"""The four rollups of quantity sold.

Names are compared exactly, and null names and dates form their own groups. Identical sale records
represent separate sales and are not deduplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc_nulls_last, grouping_id, when
from pyspark.sql.types import DataType, StructType

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.functions.text import folded
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.schemas import BIGINT, INT, STRING, struct

# The finest grain, from which every rollup can be aggregated.
_GRAIN_COLUMNS = {"brand": STRING, "line": STRING, "year": INT, "month": INT}
GRAIN_TOTALS_SCHEMA = struct(**_GRAIN_COLUMNS, qty=BIGINT)


@dataclass(frozen=True)
class Rollup:
    """The sum of ``qty`` grouped by ``keys``, stored in the table ``name``."""

    name: str
    keys: tuple[str, ...]

    @property
    def period_keys(self) -> tuple[str, ...]:
        """The year and month keys, or an empty tuple if the rollup is not monthly."""
        return tuple(key for key in self.keys if key in PERIOD_KEYS)

    def schema(self, qty: DataType = BIGINT) -> StructType:
        return struct(**{key: _GRAIN_COLUMNS[key] for key in self.keys}, qty=qty)

    def of_sales(self, sales: DataFrame) -> DataFrame:
        """Compute the rollup from sale records."""
        return self.of_grain(with_period(sales))

    def of_grain(self, grain_df: DataFrame) -> DataFrame:
        """Compute the rollup from the output of ``aggregate_to_monthly_grain``."""
        return grain_df.groupBy(*self.keys).agg(total_qty())

    def in_report_order(self, totals: DataFrame) -> DataFrame:
        """Sort monthly rollups by their keys, and other rollups by descending quantity first."""
        qty_order = [] if self.period_keys else [desc_nulls_last("qty")]
        return totals.orderBy(*qty_order, *self.keys)


BY_MONTH = Rollup("sales_by_month", ("year", "month"))
BY_BRAND_LINE = Rollup("sales_by_brand_line", ("brand", "line"))
BY_BRAND_MONTH = Rollup("sales_by_brand_month", ("brand", "year", "month"))
BY_LINE_MONTH = Rollup("sales_by_line_month", ("line", "year", "month"))
ROLLUPS = (BY_MONTH, BY_BRAND_LINE, BY_BRAND_MONTH, BY_LINE_MONTH)


def aggregate_to_monthly_grain(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum quantity by brand, line, year and month, so all rollups can share a single scan."""
    return with_period(sales).groupBy(*_GRAIN_COLUMNS).agg(total_qty(), *extra_aggs)


def compute_all_rollups(sales: DataFrame) -> DataFrame:
    """Compute all four rollups in a single scan, labeled by ``target``; unused keys are null."""
    target = coalesce(
        *[
            when(grouping_id() == _grouping_id(rollup), rollup.name)
            for rollup in ROLLUPS
        ]
    )
    return (
        aggregate_to_monthly_grain(sales)
        .groupingSets([rollup.keys for rollup in ROLLUPS], *_GRAIN_COLUMNS)
        .agg(target.alias("target"), total_qty())
        .select("target", *_GRAIN_COLUMNS, "qty")
    )


def union_rollups(totals: Mapping[Rollup, DataFrame]) -> DataFrame:
    """Union the four separate rollups into the output schema of ``compute_all_rollups``."""
    totals_by_name = {rollup.name: df for rollup, df in totals.items()}
    return union_with_label("target", totals_by_name).select(
        "target", *_GRAIN_COLUMNS, "qty"
    )


def normalized_brand_line_totals(sales: DataFrame) -> DataFrame:
    """Aggregate by brand and line, ignoring case, accents and trailing spaces in the names.

    Each group uses its lexicographically smallest spellings. Sales are pre-aggregated by exact
    name, so normalization cost scales with the number of spellings rather than the row count.
    """
    spellings = sales.groupBy("brand", "line").agg(row_count(), total_qty())
    return (
        spellings.withColumns(
            {"brand_key": folded("brand"), "line_key": folded("line")}
        )
        .groupBy("brand_key", "line_key")
        .agg(
            F.min("brand").alias("brand"),
            F.min("line").alias("line"),
            F.sum("row_count").alias("row_count"),
            total_qty(),
        )
        .drop("brand_key", "line_key")
    )


def cataloged_brand_line_totals(
    sales: DataFrame, brands: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate by the catalog names for each brand and line ID; unmatched IDs get a null name.

    This keeps a renamed brand in one row. Sales are pre-aggregated by ID before the lookup joins.
    """
    totals = sales.groupBy("brand_id", "line_id").agg(row_count(), total_qty())
    with_brand = lookup_join(totals, brands, ["brand_id"], "left")
    return (
        lookup_join(with_brand, lines, ["line_id"], "left")
        .groupBy("brand", "line")
        .agg(F.sum("row_count").alias("row_count"), total_qty())
    )


def _grouping_id(rollup: Rollup) -> int:
    return sum(
        1 << bit
        for bit, key in enumerate(reversed(_GRAIN_COLUMNS))
        if key not in rollup.keys
    )
