"""Rollup queries and jobs over a folder of input tables.

Jobs write their tables to ``output``, or to a scratch folder if none is given.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.functions.dates import start_of_day
from shelfpulse.rollups import best_sellers, loads, refresh, spellings, targets
from shelfpulse.rollups.best_sellers import DEFAULT_PERIOD
from shelfpulse.rollups.targets import (
    BY_BRAND_LINE,
    BY_BRAND_MONTH,
    BY_LINE_MONTH,
    BY_MONTH,
)
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.sources.dataset import read_sales, read_tables

_YEAR_END_RUNS = (date(2019, 12, 31), date(2020, 1, 1), date(2020, 1, 2))


def rollup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold per year and month, without storing it."""
    return BY_MONTH.in_report_order(BY_MONTH.of_sales(read_sales(spark, data_dir)))


def rollup_brand_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold per brand and line in descending order, without storing it."""
    return BY_BRAND_LINE.in_report_order(
        BY_BRAND_LINE.of_sales(read_sales(spark, data_dir))
    )


def rollup_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold per brand, year and month, without storing it."""
    return BY_BRAND_MONTH.in_report_order(
        BY_BRAND_MONTH.of_sales(read_sales(spark, data_dir))
    )


def rollup_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold per line, year and month, without storing it."""
    return BY_LINE_MONTH.in_report_order(
        BY_LINE_MONTH.of_sales(read_sales(spark, data_dir))
    )


def rollup_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four rollups in a single scan of the sales."""
    return targets.compute_all_rollups(read_sales(spark, data_dir))


def rollup_brand_line_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by brand and line, ignoring case, accents and trailing spaces in the names."""
    return targets.normalized_brand_line_totals(read_sales(spark, data_dir))


def rollup_brand_line_cataloged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by brand and line, using catalog names instead of those entered by outlets."""
    tables = read_tables(
        spark, data_dir, "sale_records", "brand_catalog", "line_catalog"
    )
    return targets.cataloged_brand_line_totals(*tables)


def top_line(
    spark: SparkSession,
    data_dir: str,
    period: tuple[int, int] = DEFAULT_PERIOD,
    fold_names: bool = False,
) -> DataFrame:
    """Return the best-selling line for the given month.

    With ``fold_names``, names that differ only in case, accents or trailing spaces are grouped.
    """
    sales = read_sales(spark, data_dir)
    if fold_names:
        totals = spellings.normalized_monthly_totals(sales, "line")
        return best_sellers.best_line(totals["line"], period)
    return best_sellers.best_line_of_sales(sales, period)


def top_lines_per_month(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the best-selling lines for each month."""
    return best_sellers.best_lines(
        BY_LINE_MONTH.of_sales(read_sales(spark, data_dir)), count
    )


def sales_by_month_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append the quantity per year and month to its target, and return the target."""
    sales = read_sales(spark, data_dir)
    return loads.load_rollup(
        sales, BY_MONTH, resolve_output_folder(spark, output), run_date
    )


def sales_by_brand_line_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append the quantity per brand and line to its target, and return the target."""
    sales = read_sales(spark, data_dir)
    return loads.load_rollup(
        sales, BY_BRAND_LINE, resolve_output_folder(spark, output), run_date
    )


def sales_by_brand_month_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append the quantity per brand, year and month to its target, and return the target."""
    sales = read_sales(spark, data_dir)
    return loads.load_rollup(
        sales, BY_BRAND_MONTH, resolve_output_folder(spark, output), run_date
    )


def sales_by_line_month_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append the quantity per line, year and month to its target, and return the target."""
    sales = read_sales(spark, data_dir)
    return loads.load_rollup(
        sales, BY_LINE_MONTH, resolve_output_folder(spark, output), run_date
    )


def folded_monthly_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Append monthly brand and line totals by normalized name, and flag each month's top line."""
    sales = read_sales(spark, data_dir)
    return spellings.load_normalized_rollups(
        sales, resolve_output_folder(spark, output), run_date
    )


def rollup_append_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: Sequence[date] = _YEAR_END_RUNS,
) -> DataFrame:
    """Append a snapshot of the line and month rollup as of each run date."""
    sales = read_sales(spark, data_dir)
    return loads.append_history(
        sales, BY_LINE_MONTH, resolve_output_folder(spark, output), run_dates
    )


def rollup_int_range_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Load the rollups into 32-bit integer targets, rejecting any target whose sums overflow."""
    sales = read_sales(spark, data_dir)
    return loads.load_int_targets(sales, resolve_output_folder(spark, output), run_date)


def rollup_period_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2019, 12, 1),
) -> DataFrame:
    """Overwrite the partitions of the brand and month rollup affected by newly loaded sales.

    A new target is initialized from the sales loaded before ``since``. Each run then processes
    only the sales loaded after the target's watermark, so reruns are idempotent.
    """
    sales = read_sales(spark, data_dir)
    target = refresh.PartitionedTarget(
        spark, resolve_output_folder(spark, output), BY_BRAND_MONTH
    )
    _initialize_if_empty(target, sales, since)
    if new_batch := refresh.get_incremental_batch(target.table, sales):
        target.refresh(sales, *new_batch)
    return target.table.read()


def rollup_delta_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2019, 7, 1),
) -> DataFrame:
    """Add the newly loaded sales to the stored brand and line totals.

    A new target is initialized from the sales loaded before ``since``. Each run then adds only
    the sales loaded after the target's watermark, so reruns are idempotent.
    """
    sales = read_sales(spark, data_dir)
    target = refresh.IncrementalTarget(
        spark, resolve_output_folder(spark, output), BY_BRAND_LINE
    )
    _initialize_if_empty(target, sales, since)
    if new_batch := refresh.get_incremental_batch(target.table, sales):
        target.add(*new_batch)
    return target.table.read()


def check_target(
    spark: SparkSession, data_dir: str, output: str, target: str = BY_LINE_MONTH.name
) -> DataFrame:
    """Reconcile a target's latest snapshot against the sales and return the mismatched groups."""
    rollups = {rollup.name: rollup for rollup in targets.ROLLUPS}
    if target not in rollups:
        raise ValueError(f"the targets are {', '.join(rollups)}")
    table = loads.target_table(spark, output, rollups[target])
    latest_snapshot = table.read_batches(*table.batches()[-1:])
    return refresh.find_drift(
        rollups[target], latest_snapshot, read_sales(spark, data_dir)
    )


def _initialize_if_empty(
    target: refresh.PartitionedTarget | refresh.IncrementalTarget,
    sales: DataFrame,
    since: date,
) -> None:
    history = sales.filter(col("loaded_at") < start_of_day(since))
    if not target.table.batches() and (
        initial_batch := refresh.get_incremental_batch(target.table, history)
    ):
        target.load(*initial_batch)
