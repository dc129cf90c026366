"""Publishing of trusted sales: valid records with names standardized against the catalogs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfpulse.functions.dates import days_between
from shelfpulse.functions.numbers import row_count, sum_or_zero, total_qty
from shelfpulse.operators.joins import fits_broadcast, lookup_join
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.quality.reconciliation import find_invalid_loads
from shelfpulse.quality.repeats import LOAD_KEYS, summarize_loads
from shelfpulse.rollups.targets import ROLLUPS, aggregate_to_monthly_grain
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.releases import Release, latest_release, next_release
from shelfpulse.sinks.scratch import materialize

CLEAN, LEFT_OUT = "sales", "left_out"


def trusted_sales(spark: SparkSession, folder: str) -> Release:
    """Return the latest release in ``folder``: ``CLEAN``, ``LEFT_OUT`` and the four roll-ups."""
    return latest_release(spark, f"{folder}/trusted_sales")


def publish_trusted_sales(
    records: DataFrame,
    register: DataFrame,
    brands: DataFrame,
    lines: DataFrame,
    folder: str,
) -> None:
    """Atomically replace all six tables if the written clean and rejected rows sum to the input."""
    spark = records.sparkSession
    loads = materialize(summarize_loads(records))
    invalid_loads = find_invalid_loads(records, register, loads)
    with next_release(spark, f"{folder}/trusted_sales") as draft:
        with _classified_records(records, invalid_loads) as classified:
            valid = classified.filter(col("reason").isNull())
            standardized = _with_listed_name(
                _with_listed_name(valid, brands, "brand"), lines, "line"
            )
            clean = draft.write(CLEAN, standardized.select(records.columns))
            rejected = draft.write(
                LEFT_OUT, classified.filter(col("reason").isNotNull())
            )
        monthly_totals = materialize(aggregate_to_monthly_grain(clean, row_count()))
        _validate_control_totals(
            loads,
            union_by_name(monthly_totals, rejected.withColumn("row_count", lit(1))),
        )
        run_concurrently(
            spark,
            *[
                partial(draft.write, r.name, r.of_grain(monthly_totals))
                for r in ROLLUPS
            ],
        )


@contextmanager
def _classified_records(records: DataFrame, void: DataFrame) -> Iterator[DataFrame]:
    """Yield the records with their rejection ``reason``, for reuse within the ``with`` block.

    A broadcast join is cheap to recompute. A shuffle join runs once and is persisted to disk.
    """
    classified = _with_rejection_reason(records, void)
    if not fits_broadcast(void):
        classified.persist(StorageLevel.DISK_ONLY)
    try:
        yield classified
    finally:
        classified.unpersist()


def _with_rejection_reason(records: DataFrame, void: DataFrame) -> DataFrame:
    """Add the first matching rejection ``reason``: the load-level one, 'bad_date' or 'no_qty'."""
    delay_days = days_between("sold_at", "loaded_at")
    row_reason = when(delay_days.isNull() | (delay_days < 0), "bad_date").when(
        col("qty").isNull(), "no_qty"
    )
    flagged = lookup_join(records, void, LOAD_KEYS, "left")
    return flagged.select(
        *records.columns, coalesce("reason", row_reason).alias("reason")
    )


def _with_listed_name(records: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    joined = lookup_join(
        records, catalog.withColumnRenamed(kind, "listed"), [f"{kind}_id"], "left"
    )
    return joined.withColumn(kind, coalesce("listed", kind)).drop("listed")


def _validate_control_totals(loaded: DataFrame, stored: DataFrame) -> None:
    agg_exprs = sum_or_zero("row_count").alias("row_count"), total_qty()
    expected, actual = (totals.agg(*agg_exprs).first() for totals in (loaded, stored))
    if actual != expected:
        raise RuntimeError(f"nothing was published: {actual} was written of {expected}")
