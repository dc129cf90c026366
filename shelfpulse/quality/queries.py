"""Data quality checks and repairs over a folder of input tables.

Jobs that write tables use ``output``, or scratch space if it is not given.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.numbers import row_count
from shelfpulse.quality import (
    catalogs,
    corrections,
    identity,
    keying,
    profile,
    publishing,
    reconciliation,
    repeats,
)
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.sinks.tables import save_snapshot
from shelfpulse.sources.dataset import read_sales, read_table, read_tables


def sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale records as a post-load check."""
    return read_sales(spark, data_dir).agg(row_count())


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and suspect values in each business column of the sales."""
    return profile.profile_columns(read_sales(spark, data_dir))


def late_sales_report(
    spark: SparkSession, data_dir: str, grace_days: int = 7
) -> DataFrame:
    """Summarize late-arriving sales by month, to help decide how long a month must stay open."""
    return profile.summarize_late_arrivals(read_sales(spark, data_dir), grace_days)


def sales_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand and line ids and names in the sales that do not match the catalogs."""
    tables = read_tables(
        spark, data_dir, "sale_records", "brand_catalog", "line_catalog"
    )
    return catalogs.find_catalog_mismatches(*tables)


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of each brand across name and id changes, with their combined sales."""
    return identity.group_brand_ids(read_sales(spark, data_dir))


def copied_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files that exactly duplicate another file's sales and inflate the totals."""
    return repeats.find_duplicate_files(read_sales(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's loaded quantity into reloaded, superseded, duplicate and valid sales."""
    return reconciliation.reconcile(
        *read_tables(spark, data_dir, "sale_records", "sale_files")
    )


def file_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are unregistered, never loaded, loaded before receipt or reloaded."""
    tables = read_tables(spark, data_dir, "sale_records", "sale_files")
    return reconciliation.find_register_mismatches(*tables)


def keying_error_report(
    spark: SparkSession, data_dir: str, times_usual: int = 10
) -> DataFrame:
    """Report quantities far above their line's median sale, and whether they were reversed."""
    return keying.find_quantity_outliers(read_sales(spark, data_dir), times_usual)


def sales_reload_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return a snapshot of the sales with only the latest load of each file."""
    deduplicated = repeats.keep_latest_loads(read_sales(spark, data_dir))
    return save_snapshot(
        deduplicated, f"{resolve_output_folder(spark, output)}/repaired_sales"
    )


def sales_file_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = "opening",
) -> DataFrame:
    """Append the sales as ``batch``, apply file corrections and return the restated totals."""
    sales = corrections.CorrectableSales(spark, resolve_output_folder(spark, output))
    sales.add(read_sales(spark, data_dir), batch)
    sales.apply_corrections(read_table(spark, data_dir, "sale_files"))
    return sales.totals.read()


def clean_sales_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the clean sales, their roll-ups and all rejected records; return the clean sales."""
    folder = resolve_output_folder(spark, output)
    table_names = ("sale_records", "sale_files", "brand_catalog", "line_catalog")
    publishing.publish_trusted_sales(
        *read_tables(spark, data_dir, *table_names), folder
    )
    return publishing.trusted_sales(spark, folder).read(publishing.CLEAN)


def brand_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert brands from the sales into the brand master table and record when each last sold."""
    master = catalogs.BrandMaster(spark, resolve_output_folder(spark, output))
    master.start_from(read_table(spark, data_dir, "brand_catalog"))
    master.merge_sales(read_sales(spark, data_dir))
    return master.read()
