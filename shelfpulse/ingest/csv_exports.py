"""Load CSV exports, routing valid rows to the sales table and invalid rows to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.ingest.sales_table import sales_table
from shelfpulse.schemas import INT, SALE, STRING, struct
from shelfpulse.sinks.tables import AppendTable
from shelfpulse.sources.csv_exports import (
    validate_lines,
    get_failures_with_row_numbers,
    read_lines,
)

_QUARANTINE_SCHEMA = struct(file_name=STRING, row_no=INT, raw_row=STRING, reason=STRING)


def quarantine_table(spark: SparkSession, base_dir: str) -> AppendTable:
    """Return the table of rejected lines, with location and reason, for outlets to correct."""
    return AppendTable(spark, f"{base_dir}/csv_quarantine", _QUARANTINE_SCHEMA)


def load_exports(
    spark: SparkSession, export_dir: str, base_dir: str, batch_id: str
) -> None:
    """Load all exports in ``export_dir`` into the tables under ``base_dir``.

    An invalid line does not block the rest of its file. Loads are idempotent: retrying a batch,
    for example after a failure, writes only to tables that have not committed it yet.
    """
    validated = validate_lines(read_lines(spark, export_dir))
    quarantine = quarantine_table(spark, base_dir)
    if not quarantine.has(batch_id):
        quarantine.append(get_failures_with_row_numbers(validated), batch_id)
    sales = validated.filter("is_sale").select(
        col("file_name").alias("file_path"), *SALE.names
    )
    sales_table(spark, base_dir).append(sales, batch_id)


def quarantine_lines(
    lines: DataFrame, base_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Validate lines that have a ``row_no``, quarantine failures and return all quarantine rows."""
    quarantine = quarantine_table(lines.sparkSession, base_dir)
    failures = validate_lines(lines).filter(col("reason").isNotNull())
    quarantine.append(failures.select(_QUARANTINE_SCHEMA.names), batch_id)
    return quarantine.read()
