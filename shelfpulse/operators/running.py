"""Running sums and lagged values over groups of any size.

A standard window sorts an entire group in one task. This module first splits the sorted rows into
slices of roughly equal size. Window functions run within each slice, and groups that span slices
carry values over from earlier slices through a one-row summary of each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from shelfpulse.operators.joins import hot_key_threshold
from shelfpulse.sinks.scratch import materialize

_SLICE_KEYS = ["_group", "_slice"]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are totally ordered within each group. Create with ``sort_within_groups``."""

    sliced: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal ones."""
        return self.sliced.drop(*_SLICE_KEYS, "_place")

    def with_running_sums(self, **measures: Column) -> "OrderedGroups":
        """Add an inclusive running sum of each non-null measure, named after its keyword."""
        slice_totals = self.sliced.groupBy(_SLICE_KEYS).agg(
            *[F.sum(measure).alias(name) for name, measure in measures.items()]
        )
        preceding_slices = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = struct(
            *[F.sum(name).over(preceding_slices).alias(name) for name in measures]
        )
        running_window = _within_slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.sum(measure).over(running_window)
            + coalesce(col("_carried")[name], lit(0))
            for name, measure in measures.items()
        }
        return self._extended(slice_totals, carryover, running_sums)

    def with_previous(self, output_col: str, input_col: str) -> "OrderedGroups":
        """Add ``input_col`` lagged by one row as ``output_col``; null for a group's first row."""
        last_values = self.sliced.groupBy(_SLICE_KEYS).agg(
            max_by(input_col, "_place").alias(input_col)
        )
        is_first = row_number().over(_within_slice_window()) == 1
        lag_in_slice = lag(input_col).over(_within_slice_window())
        previous = when(is_first, col("_carried")).otherwise(lag_in_slice)
        return self._extended(
            last_values,
            lag(input_col).over(_cross_slice_window()),
            {output_col: previous},
        )

    def _extended(
        self, summaries: DataFrame, carryover: Column, columns: dict[str, Column]
    ) -> "OrderedGroups":
        # Only a slice's first group can start in an earlier slice, so at most one row per slice is
        # broadcast.
        is_continuation = row_number().over(_cross_slice_window()) > 1
        carryover_df = (
            summaries.select(
                *_SLICE_KEYS,
                carryover.alias("_carried"),
                is_continuation.alias("_continued"),
            )
            .filter("_continued")
            .drop("_continued")
        )
        joined = self.sliced.join(broadcast(carryover_df), _SLICE_KEYS, "left")
        return OrderedGroups(joined.withColumns(columns).drop("_carried"))


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort ``df`` within each group of ``keys``; with no keys, all rows form one group.

    ``order_by`` must not produce ties. Spark's sort samples its range boundaries, so row positions
    are checkpointed before use. Slices are sized to stay within the hot-key threshold, giving a few
    hundred slices plus at most two per partition, regardless of the row count.
    """
    group_key = struct(*keys) if keys else lit(0)
    index_cols = {"_group": group_key, "_place": monotonically_increasing_id()}
    indexed = materialize(df.orderBy(*keys, *order_by).withColumns(index_cols))
    slice_number = expr(f"_place DIV {hot_key_threshold(indexed.count())}")
    return OrderedGroups(indexed.withColumn("_slice", slice_number))


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE_KEYS).orderBy("_place")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
