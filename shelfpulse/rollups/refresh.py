"""Incremental refresh and drift detection for stored rollups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from shelfpulse.functions.dates import PERIOD_KEYS, in_periods, with_period
from shelfpulse.functions.numbers import row_count, sum_or_zero, total_qty
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.rollups.targets import (
    GRAIN_TOTALS_SCHEMA,
    Rollup,
    aggregate_to_monthly_grain,
)
from shelfpulse.schemas import BIGINT, BOOLEAN, STRING, TIME, struct
from shelfpulse.sinks.merges import add_totals, merge
from shelfpulse.sinks.tables import AppendTable, VersionedTable

_WATERMARK_PREFIX = "until-"


def get_incremental_batch(
    target: AppendTable, df: DataFrame
) -> tuple[DataFrame, str] | None:
    """Return the records loaded after the target's watermark, along with their batch name.

    The name encodes their maximum ``loaded_at``, so committing the batch also advances the
    watermark. Returns None if there are no new records. Source loads must become visible
    atomically and in order.
    """

    def timestamp_literal(iso_timestamp: str) -> Column:
        return lit(str(datetime.fromisoformat(iso_timestamp))).cast(TIME)

    for last_batch in target.batches()[-1:]:
        if not last_batch.startswith(_WATERMARK_PREFIX):
            raise ValueError(
                f"{target.path} does not say up to which load it is complete"
            )
        df = df.filter(
            col("loaded_at")
            > timestamp_literal(last_batch.removeprefix(_WATERMARK_PREFIX))
        )
    if watermark := df.agg(F.max("loaded_at").cast("string")).first()[0]:
        batch = _WATERMARK_PREFIX + watermark.replace(" ", "T").replace(":", "")
        return df.filter(col("loaded_at") <= timestamp_literal(watermark)), batch
    return None


class PartitionedTarget:
    """A rollup partitioned by month, where a refresh recomputes only the affected partitions.

    ``refreshed`` flags the rows in partitions recomputed since the last full load.
    """

    def __init__(self, spark: SparkSession, folder: str, rollup: Rollup):
        if not rollup.period_keys:
            raise ValueError(f"{rollup.name} has no months to refresh")
        self.rollup = rollup
        schema = struct(rollup.schema(), refreshed=BOOLEAN)
        self.table = VersionedTable(
            spark, f"{folder}/{rollup.name}_by_period", schema, PERIOD_KEYS
        )

    def load(self, sales: DataFrame, batch: str) -> bool:
        """Overwrite the entire target with the rollup of ``sales``."""
        totals = self.rollup.of_sales(sales).withColumn("refreshed", lit(False))
        return self.table.replace(totals, batch, self.table.partitions())

    def refresh(self, sales: DataFrame, changes: DataFrame, batch: str) -> bool:
        """Recompute from ``sales`` the partitions affected by inserts or deletes in ``changes``.

        A partition with no remaining sales is cleared. Replaying a batch is a no-op.
        """
        if self.table.has(batch):
            return False
        partitions = self.table.partitions_of(with_period(changes))
        totals = self.rollup.of_sales(sales.filter(in_periods("sold_at", partitions)))
        return self.table.replace(
            totals.withColumn("refreshed", lit(True)), batch, partitions
        )


class IncrementalTarget:
    """A rollup that merges in batches of new sales without rescanning historical sales.

    ``qty_before`` and ``action`` record how the latest batch affected each group.
    """

    def __init__(self, spark: SparkSession, folder: str, rollup: Rollup):
        self.rollup = rollup
        schema = struct(
            rollup.schema()[:-1], qty_before=BIGINT, qty=BIGINT, action=STRING
        )
        self.table = VersionedTable(spark, f"{folder}/{rollup.name}_merged", schema)

    def load(self, sales: DataFrame, batch: str) -> bool:
        """Overwrite the entire target with the rollup of ``sales``, marking every group 'kept'."""
        audit_columns = {"qty_before": col("qty"), "action": lit("kept")}
        return self.table.replace(
            self.rollup.of_sales(sales).withColumns(audit_columns), batch
        )

    def add(self, sales: DataFrame, batch: str) -> bool:
        """Add a batch of sales to the totals. Replaying a batch is a no-op."""
        return merge(self.table, self.rollup.of_sales(sales), self._combine, batch)

    def _combine(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        keys = self.rollup.keys
        is_stored = col("side") == "stored"
        action = (
            when(bool_and(is_stored), "kept")
            .when(bool_or(is_stored), "updated")
            .otherwise("inserted")
        )
        return (
            union_with_label(
                "side", {"stored": stored_df.select(*keys, "qty"), "new": new_df}
            )
            .groupBy(*keys)
            .agg(
                F.sum(when(is_stored, col("qty"))).alias("qty_before"),
                total_qty(),
                action.alias("action"),
            )
        )


def grain_table(sales_table: AppendTable) -> VersionedTable:
    """Return the table that stores ``aggregate_to_monthly_grain`` output for a sales table.

    Each batch is named after the number of sales batches it covers. The table also stores row
    counts, which are used to find the most frequent spelling of a name.
    """
    schema = struct(GRAIN_TOTALS_SCHEMA, row_count=BIGINT)
    return VersionedTable(sales_table.spark, f"{sales_table.path}_grain", schema)


def update_grain(sales_table: AppendTable) -> DataFrame:
    """Merge unprocessed sales batches into the grain table and return its contents."""
    target = grain_table(sales_table)
    batches = sales_table.batches()
    num_processed = max(map(int, target.batches()), default=0)
    new_totals = aggregate_to_monthly_grain(
        sales_table.read_batches(*batches[num_processed:]), row_count()
    )
    add_totals(target, new_totals, ["qty", "row_count"], str(len(batches)))
    return target.read()


def find_drift(rollup: Rollup, stored_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the groups where a stored rollup differs from the rollup of ``sales``.

    ``status`` is 'missing' if the group is not stored, 'changed' if its sum differs and 'stale'
    if it no longer has any sales. The differences sum to the change in the overall total.
    """
    is_stored = col("side") == "stored"
    stored_qty = when(is_stored, col("qty"))
    current_qty = when(~is_stored, col("qty"))
    status = (
        when(~bool_or(is_stored), "missing")
        .when(bool_and(is_stored), "stale")
        .when(~F.sum(stored_qty).eqNullSafe(F.sum(current_qty)), "changed")
    )
    return (
        union_with_label(
            "side", {"stored": stored_df, "current": rollup.of_sales(sales)}
        )
        .groupBy(*rollup.keys)
        .agg(
            status.alias("status"),
            F.sum(stored_qty).alias("stored_qty"),
            F.sum(current_qty).alias("current_qty"),
            (sum_or_zero(current_qty) - sum_or_zero(stored_qty)).alias("difference"),
        )
        .filter(col("status").isNotNull())
    )
