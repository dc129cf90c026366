"""Streaming jobs that ingest and aggregate sale records."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, to_date, when

from shelfpulse.functions.dates import PERIOD_KEYS, days_between, with_period
from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.rollups.targets import (
    ROLLUPS,
    aggregate_to_monthly_grain,
    union_rollups,
)
from shelfpulse.schemas import BIGINT, DATE, PERIOD, SALE_RECORDS, STRING, struct
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.merges import add_totals, upsert
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable, VersionedTable
from shelfpulse.streaming.feeds import (
    append_to_files,
    event_time,
    await_queries,
    for_each_batch,
)


class SalesIngestion:
    """Appends incoming sale records, unchanged, to a sales table exactly once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.home = f"{base_dir}/sales_intake"

    def run(self, records: DataFrame) -> None:
        await_queries(
            append_to_files(records, f"{self.home}/sales", f"{self.home}/progress")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(SALE_RECORDS).parquet(f"{self.home}/sales")

    def loads(self) -> DataFrame:
        """Return the row count, total quantity and undated row count for each file load."""
        undated = count_if(col("sold_at").isNull()).alias("undated_rows")
        return (
            self.read()
            .groupBy("file_id", "loaded_at")
            .agg(row_count(), total_qty(), undated)
        )


class LiveRollups:
    """Incrementally updates the four rollups, accepting arbitrarily late records.

    The target tables are the only state. Each batch is merged into the affected months, and each
    target independently tracks which batches it has committed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.home = f"{base_dir}/live_rollups"
        self.targets = {
            rollup: VersionedTable(
                spark, f"{self.home}/{rollup.name}", rollup.schema(), rollup.period_keys
            )
            for rollup in ROLLUPS
        }

    def run(self, records: DataFrame) -> None:
        sales = records.select("brand", "line", "sold_at", "qty")
        await_queries(for_each_batch(sales, self.apply, f"{self.home}/progress"))

    def apply(self, sales: DataFrame, batch_id: str) -> None:
        monthly_sales = materialize(aggregate_to_monthly_grain(sales))
        merges = [
            partial(
                add_totals,
                target,
                monthly_sales.select(*rollup.keys, "qty"),
                ["qty"],
                batch_id,
            )
            for rollup, target in self.targets.items()
        ]
        run_concurrently(sales.sparkSession, *merges)

    def read(self) -> DataFrame:
        return union_rollups(
            {rollup: target.read() for rollup, target in self.targets.items()}
        )


class DailyLineTotals:
    """Aggregates daily sales per product line, closing each day after ``grace_days``.

    Lateness depends on each record's own timestamps. For input in ``loaded_at`` order, batch
    boundaries do not affect the result and the watermark only evicts state for closed days.
    Rejected records go to a quarantine table with a ``reason``: 'late', 'invalid', or 'closed' if
    the record was loaded on time but reached the stream after its day had closed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, grace_days: int = 7):
        self.home = f"{base_dir}/daily_line_totals"
        self.grace_days = grace_days
        schema = struct(
            PERIOD, line_id=BIGINT, sale_date=DATE, row_count=BIGINT, qty=BIGINT
        )
        self.totals = VersionedTable(spark, f"{self.home}/totals", schema, PERIOD_KEYS)
        self.aside = AppendTable(
            spark, f"{self.home}/aside", struct(SALE_RECORDS, reason=STRING)
        )

    def run(self, records: DataFrame) -> None:
        events = union_with_label(
            "kind", {"total": self.open_days(records), "record": records}
        )
        await_queries(
            for_each_batch(events, self._store, f"{self.home}/progress", "update")
        )

    def open_days(self, records: DataFrame) -> DataFrame:
        """Return a stream of running totals for on-time records, evicting state for closed days.

        On-time records are never dated after their load, so the maximum event time never exceeds
        the latest load time and the watermark stays behind every day that can still get records.
        """
        sale_date = to_date("sold_at")
        return (
            records.filter(self._reason().isNull())
            .withColumn("day_start", event_time(sale_date.cast("timestamp_ntz")))
            .withWatermark("day_start", f"{self.grace_days + 1} days")
            .groupBy("line_id", sale_date.alias("sale_date"), "day_start")
            .agg(row_count(), total_qty())
            .drop("day_start")
        )

    def read(self) -> DataFrame:
        """Return the current totals, including days that are still open."""
        return self.totals.read().drop(*PERIOD_KEYS)

    def set_aside(self) -> DataFrame:
        return self.aside.read()

    def _reason(self) -> Column:
        delay = days_between("sold_at", "loaded_at")
        return when(delay.isNull() | (delay < 0), "invalid").when(
            delay > self.grace_days, "late"
        )

    def _store(self, events: DataFrame, batch_id: str) -> None:
        """Upsert the updated totals and quarantine rejected records.

        An on-time record was behind the watermark if the batch updated no total for its day.
        """
        events = materialize(events)
        updates = events.filter("kind = 'total'").select(
            "line_id", "sale_date", "row_count", "qty"
        )
        open_dates = updates.select("sale_date", lit(True).alias("is_open")).distinct()
        records = events.filter("kind = 'record'").withColumn(
            "sale_date", to_date("sold_at")
        )
        reason = coalesce(self._reason(), when(col("is_open").isNull(), "closed"))
        flagged = lookup_join(records, open_dates, ["sale_date"], "left")
        rejected = flagged.select(*SALE_RECORDS.names, reason.alias("reason")).dropna(
            subset="reason"
        )
        daily_totals = with_period(updates, "sale_date")
        run_concurrently(
            events.sparkSession,
            lambda: upsert(
                self.totals, daily_totals, ["line_id", "sale_date"], batch_id
            ),
            lambda: self.aside.append(rejected, batch_id),
        )
