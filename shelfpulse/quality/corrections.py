"""Restatement of sales when a corrected file supersedes an earlier file with the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from shelfpulse.functions.dates import PERIOD_KEYS, Period, period_isin, with_period
from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.operators.joins import fits_broadcast, lookup_join
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.schemas import BIGINT, PERIOD, SALE_RECORDS, struct
from shelfpulse.sinks.merges import add_totals
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import VersionedTable

_AMOUNTS = ("row_count", "qty", "removed_rows")


def find_superseded_files(register: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each registered file superseded by a later one of the same name."""
    newest_first = [desc("received_at"), desc("file_id")]
    latest_files = top_n_per_group(register, ["file_name"], newest_first, 1)
    return register.join(latest_files, "file_id", "left_anti").select("file_id")


class CorrectableSales:
    """Month-partitioned sale records and their monthly totals, with file-level corrections."""

    def __init__(self, spark: SparkSession, folder: str):
        totals_schema = struct(PERIOD, **dict.fromkeys(_AMOUNTS, BIGINT))
        self.totals = VersionedTable(spark, f"{folder}/corrected_totals", totals_schema)
        self.records = VersionedTable(
            spark,
            f"{folder}/corrected_sales",
            struct(SALE_RECORDS, PERIOD),
            PERIOD_KEYS,
        )

    def add(self, records: DataFrame, batch: str) -> None:
        """Idempotently append a batch of records and add it to the monthly totals."""
        period_records = with_period(records)
        self.records.append(period_records, batch)
        new_totals = _monthly_totals(period_records).withColumn("removed_rows", lit(0))
        add_totals(self.totals, new_totals, _AMOUNTS, batch)

    def apply_corrections(self, register: DataFrame) -> bool:
        """Delete the records of superseded files; return False if there are none to delete.

        Only affected month partitions are rewritten, and those left empty are cleared. The totals
        are written first so that retries are safe: if the job fails between the two writes, the
        next run derives the same months and totals from the records that are still stored.
        """
        superseded = materialize(find_superseded_files(register))
        subtotals = materialize(
            _totals_by_withdrawn_file(self.records.read(), superseded)
        )
        is_withdrawn = col("withdrawn_file").isNotNull()
        affected_months = self.records.partitions_of(subtotals.filter(is_withdrawn))
        if not affected_months:
            return False
        totals = self.totals.read()
        is_affected = period_isin(affected_months)
        restated = _restate_totals(
            totals.filter(is_affected), subtotals.filter(is_affected & ~is_withdrawn)
        )
        self.totals.replace(union_by_name(totals.filter(~is_affected), restated))
        can_broadcast_all = fits_broadcast(superseded)

        def drop_superseded_records(month: Period, records: DataFrame) -> DataFrame:
            withdrawn = subtotals.filter(is_withdrawn & period_isin([month]))
            file_ids = withdrawn.select(col("withdrawn_file").alias("file_id"))
            if can_broadcast_all:
                return records.join(broadcast(file_ids), "file_id", "left_anti")
            # Recheck the size: one month's ids can usually be broadcast when the full set cannot.
            return lookup_join(records, file_ids, ["file_id"], "left_anti")

        self.records.keep_only(drop_superseded_records, affected_months)
        return True


def _monthly_totals(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*PERIOD_KEYS, *keys).agg(row_count(), total_qty())


def _totals_by_withdrawn_file(records: DataFrame, superseded: DataFrame) -> DataFrame:
    """Aggregate by month and ``withdrawn_file``, which is null for retained records."""
    withdrawn_files = superseded.withColumn("withdrawn_file", col("file_id"))
    if fits_broadcast(withdrawn_files):
        measures = records.withColumn("row_count", lit(1))
    else:
        # Pre-aggregate by file to reduce the data that the join has to shuffle and sort.
        measures = materialize(_monthly_totals(records, "file_id"))
    return (
        lookup_join(measures, withdrawn_files, ["file_id"], "left")
        .groupBy(*PERIOD_KEYS, "withdrawn_file")
        .agg(F.sum("row_count").alias("row_count"), total_qty())
    )


def _restate_totals(totals: DataFrame, retained_totals: DataFrame) -> DataFrame:
    loaded_counts = totals.selectExpr(
        *PERIOD_KEYS, "row_count + removed_rows AS loaded_rows"
    )
    return (
        union_by_name(retained_totals, loaded_counts)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            total_qty(),
            (F.sum("loaded_rows") - F.sum("row_count")).alias("removed_rows"),
        )
        .filter(col("row_count") > 0)
    )
