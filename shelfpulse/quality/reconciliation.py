"""Reconciliation of loaded sales against the register of received files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.functions.numbers import row_count, sum_or_zero, total_qty
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_by_name, union_with_label
from shelfpulse.quality.corrections import find_superseded_files
from shelfpulse.quality.repeats import (
    LOAD_KEYS,
    find_duplicate_files,
    summarize_loads,
    find_replaced_loads,
)
from shelfpulse.sinks.scratch import materialize

_REASON_BY_QTY_COLUMN = {
    "reloaded_qty": "reload",
    "superseded_qty": "superseded",
    "copied_qty": "copied",
    "standing_qty": None,
}


def find_invalid_loads(
    records: DataFrame, register: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Return the invalid loads, each with the first ``reason`` that applies.

    The reason is 'reload' if the file was loaded again later, 'superseded' if a corrected file
    replaces it, and 'copied' if it duplicates another file that is not superseded. Pass a
    checkpointed result of ``summarize_loads(records)`` as ``loads`` to save a scan.
    """
    if loads is None:
        loads = materialize(summarize_loads(records))
    superseded = materialize(find_superseded_files(register))
    current_file_loads = lookup_join(loads, superseded, ["file_id"], "left_anti")
    duplicates = find_duplicate_files(records, current_file_loads).select("file_id")
    invalid_files = union_with_label(
        "of_file", {"superseded": superseded, "copied": duplicates}
    )
    replaced_loads = find_replaced_loads(loads).withColumn("of_load", lit("reload"))
    flagged = loads.join(invalid_files, "file_id", "left").join(
        replaced_loads, LOAD_KEYS, "left"
    )
    reasons = flagged.select(*LOAD_KEYS, coalesce("of_load", "of_file").alias("reason"))
    return materialize(reasons.filter(col("reason").isNotNull()))


def reconcile(records: DataFrame, register: DataFrame) -> DataFrame:
    """Split each month's ``loaded_qty``, as shown in the roll-ups, into valid and invalid parts.

    The four parts, one per ``find_invalid_loads`` reason plus the valid quantity, sum to it.
    """
    totals = materialize(
        with_period(records).groupBy(*LOAD_KEYS, *PERIOD_KEYS).agg(total_qty())
    )
    reason_sums = [
        sum_or_zero(when(col("reason").eqNullSafe(reason), col("qty"))).alias(name)
        for name, reason in _REASON_BY_QTY_COLUMN.items()
    ]
    flagged = lookup_join(
        totals, find_invalid_loads(records, register), LOAD_KEYS, "left"
    )
    return flagged.groupBy(*PERIOD_KEYS).agg(
        sum_or_zero("qty").alias("loaded_qty"), *reason_sums
    )


def find_register_mismatches(records: DataFrame, register: DataFrame) -> DataFrame:
    """Find files that were not registered as received and then loaded exactly once.

    ``problem`` is the first match among 'unregistered', 'no_rows' (never loaded, or empty),
    'loaded_before_receipt' and 'loaded_again'.
    """
    problem = (
        when(col("received_at").isNull(), "unregistered")
        .when(col("load_count") == 0, "no_rows")
        .when(col("first_loaded_at") < col("received_at"), "loaded_before_receipt")
        .when(col("load_count") > 1, "loaded_again")
    )
    return (
        union_by_name(register, records.groupBy(LOAD_KEYS).agg(row_count()))
        .groupBy("file_id")
        .agg(
            F.max("file_name").alias("file_name"),
            F.max("received_at").alias("received_at"),
            F.min("loaded_at").alias("first_loaded_at"),
            count("loaded_at").alias("load_count"),
            sum_or_zero("row_count").alias("row_count"),
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )
