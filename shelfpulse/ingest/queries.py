"""Ingestion jobs that read from landing directories or a directory of input tables.

Tables are written to ``output``, or to a scratch directory if it is not set.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.ingest import archive, csv_exports, search_pages
from shelfpulse.schemas import SALE_RECORDS
from shelfpulse.sinks import files
from shelfpulse.sinks.compaction import TARGET_FILE_BYTES, compact
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.sinks.tables import save_snapshot
from shelfpulse.sources.dataset import read_sales, read_table, table_path


def csv_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Quarantine and list CSV lines that fail sales schema validation, with location and reason."""
    lines = read_table(spark, data_dir, "csv_rows")
    return csv_exports.quarantine_lines(
        lines, resolve_output_folder(spark, output), batch
    )


def search_page_flatten(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Flatten raw search responses into typed post rows and quarantine invalid responses."""
    pages = read_table(spark, data_dir, "search_pages")
    return search_pages.flatten_pages(
        pages, resolve_output_folder(spark, output), batch
    )


def search_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty, error and malformed search responses per day."""
    return search_pages.summarize_daily_outcomes(
        read_table(spark, data_dir, "search_pages")
    )


def search_post_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new search responses, in any arrival order, into a table with one row per post."""
    post_store = search_pages.SearchPostStore(
        spark, resolve_output_folder(spark, output)
    )
    post_store.merge_pages(read_table(spark, data_dir, "search_pages"))
    return post_store.read()


def raw_sales_archive(
    spark: SparkSession, data_dir: str, output: str | None = None, partial: bool = False
) -> DataFrame:
    """Archive raw sales by month, overwriting previous data, and summarize the archive.

    Months missing from the input are removed from the archive unless ``partial`` is set.
    """
    sales_archive = archive.SalesArchive(spark, resolve_output_folder(spark, output))
    sales_archive.update(read_sales(spark, data_dir), partial)
    return sales_archive.contents()
