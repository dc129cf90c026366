"""Appending roll-ups to their target tables."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, to_date

from shelfpulse.functions.dates import start_of_day, with_period
from shelfpulse.functions.numbers import total_qty
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.rollups.targets import ROLLUPS, Rollup, compute_all_rollups
from shelfpulse.schemas import DATE, INT, struct
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable

_log = logging.getLogger(__name__)

_INT_RANGE = (-(2**31), 2**31 - 1)


def target_table(spark: SparkSession, folder: str, rollup: Rollup) -> AppendTable:
    """Return the table in ``folder`` to which each run appends a full snapshot of the roll-up."""
    return AppendTable(spark, f"{folder}/{rollup.name}", rollup.schema())


def load_rollup(
    sales: DataFrame, rollup: Rollup, folder: str, run_date: date | None = None
) -> DataFrame:
    """Append the roll-up of ``sales`` to its target and return the target in report order.

    If ``run_date`` is given, the load is idempotent for that date.
    """
    table = target_table(sales.sparkSession, folder, rollup)
    table.append(rollup.of_sales(sales), run_date and run_date.isoformat())
    return rollup.in_report_order(table.read())


def append_history(
    records: DataFrame, rollup: Rollup, folder: str, run_dates: Sequence[date]
) -> DataFrame:
    """Append a snapshot of the roll-up as of the end of each run date and return the history.

    Dates already in the history are skipped. The remaining dates share one scan of the sales.
    """
    schema = struct(struct(run_date=DATE), rollup.schema())
    table = AppendTable(records.sparkSession, f"{folder}/{rollup.name}_history", schema)
    pending_dates = sorted({day for day in run_dates if not table.has(day.isoformat())})
    if not pending_dates:
        return table.read()
    known_on = greatest(to_date("loaded_at"), lit(pending_dates[0])).alias("known_on")
    loaded = records.filter(
        col("loaded_at") < start_of_day(pending_dates[-1] + timedelta(days=1))
    )
    increments = materialize(
        with_period(loaded).groupBy(*rollup.keys, known_on).agg(total_qty())
    )
    for day in pending_dates:
        totals = rollup.of_grain(increments.filter(col("known_on") <= day))
        table.append(totals.withColumn("run_date", lit(day)), day.isoformat())
    return table.read()


def load_int_targets(
    sales: DataFrame, folder: str, run_date: date | None = None
) -> DataFrame:
    """Load the four roll-ups into targets with a 32-bit ``qty`` and return a summary per target.

    A target is skipped entirely if any of its sums would overflow; the others are still loaded. The
    overflowing groups are appended to the ``out_of_range_groups`` table.
    """
    spark = sales.sparkSession
    batch = run_date and run_date.isoformat()
    totals = materialize(compute_all_rollups(sales))
    is_out_of_range = ~col("qty").between(*_INT_RANGE)
    overflows = totals.filter(is_out_of_range)
    AppendTable(spark, f"{folder}/out_of_range_groups", overflows.schema).append(
        overflows, batch
    )
    rejected_targets = {
        row.target for row in overflows.select("target").distinct().collect()
    }

    summaries = {}
    for rollup in ROLLUPS:
        table = AppendTable(
            spark, f"{folder}/{rollup.name}_int32", rollup.schema(qty=INT)
        )
        groups = totals.filter(col("target") == rollup.name).select(*rollup.keys, "qty")
        if rollup.name in rejected_targets:
            _log.warning("%s was not loaded: some sums do not fit 32 bits", rollup.name)
        else:
            table.append(groups, batch)
        summaries[rollup.name] = groups.agg(
            count("*").alias("group_count"),
            count_if(is_out_of_range).alias("out_of_range"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
        ).withColumn("stored_rows", table.read().agg(count("*")).scalar())
    return union_with_label("target", summaries)
