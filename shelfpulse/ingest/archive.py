"""Parquet archive of raw sales, partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shelfpulse.functions.dates import PERIOD_KEYS, Period, in_periods, with_period
from shelfpulse.functions.numbers import fingerprint, row_count, total_qty
from shelfpulse.ingest.sales_table import monthly_sales_table, sale_span
from shelfpulse.schemas import SALE_RECORDS


class SalesArchive:
    """Raw sale records partitioned by month, with a separate partition for null timestamps."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = monthly_sales_table(spark, f"{base_dir}/sales_archive")

    def update(self, records: DataFrame, partial: bool = False) -> bool:
        """Overwrite the archive with ``records``, or only the months they cover if ``partial``.

        Unchanged partitions are skipped, so a nightly run over the full history shuffles and
        writes only the months that changed. Return False if nothing changed.
        """
        if not self.table.batches():
            return self.table.replace(with_period(records))
        incoming = _compute_fingerprints(with_period(records))
        existing = _compute_fingerprints(self.table.read(incoming if partial else None))
        changed = {month for month, _ in incoming.items() ^ existing.items()}
        updates = with_period(records.filter(in_periods("sold_at", changed)))
        return bool(changed) and self.table.replace(updates, partitions=changed)

    def read(self, *periods: Period) -> DataFrame:
        """Read all records, or scan only the partitions for ``periods`` if any are given."""
        return self.table.read(periods or None)

    def contents(self) -> DataFrame:
        """Return summary statistics for each archived month."""
        file_count = count_distinct("file_id").alias("file_count")
        by_month = self.read().groupBy(*PERIOD_KEYS)
        return by_month.agg(row_count(), file_count, total_qty(), *sale_span())


def _compute_fingerprints(records: DataFrame) -> dict[Period, tuple[int, int]]:
    monthly_stats = records.groupBy(*PERIOD_KEYS).agg(
        row_count(), fingerprint(*SALE_RECORDS.names)
    )
    return {row[:2]: row[2:] for row in monthly_stats.collect()}
