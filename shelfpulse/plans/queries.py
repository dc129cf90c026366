"""Entry points for the daily pipeline and the setup of the SQL database over its tables."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from shelfpulse.plans import daily, warehouse
from shelfpulse.plans.steps import DailyRun
from shelfpulse.rollups.best_sellers import DEFAULT_PERIOD
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.social.search import SearchConfig


def run_daily(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str,
    output: str,
    run_date: date,
    period: tuple[int, int] = DEFAULT_PERIOD,
    search: SearchConfig = SearchConfig(),
    legacy: bool = False,
    retry_wait_seconds: float = 300,
    fold_names: bool = False,
) -> DataFrame:
    """Ingest workbooks, load the four rollups, then store posts about the best-selling line.

    A failed step is retried once after ``retry_wait_seconds``. Rerunning the job for the same date
    skips completed steps. With ``fold_names``, names that differ only in case, accents or trailing
    spaces are normalized to one name in all rollups, which also affects the best-seller selection.
    """
    run = DailyRun(spark, output, run_date, retry_wait_seconds)
    return daily.run_day(run, data_dir, drop_folder, period, search, legacy, fold_names)
