"""Daily pipeline: ingest workbooks, load rollups and store posts about the best-selling line."""

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.ingest.sales_table import load_opening_sales, sales_table
from shelfpulse.ingest.workbooks import WorkbookLoader
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.plans.steps import DailyRun
from shelfpulse.rollups.best_sellers import DEFAULT_PERIOD, best_line, get_line_name
from shelfpulse.rollups.loads import target_table
from shelfpulse.rollups.refresh import grain_table, update_grain
from shelfpulse.rollups.spellings import with_canonical_names
from shelfpulse.rollups.targets import (
    BY_LINE_MONTH,
    ROLLUPS,
    Rollup,
    aggregate_to_monthly_grain,
)
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable
from shelfpulse.social.search import SearchConfig, line_posts_table, search_line_posts
from shelfpulse.sources.dataset import read_tables

_log = logging.getLogger(__name__)


def run_day(
    run: DailyRun,
    data_dir: str,
    drop_folder: str,
    period: tuple[int, int] = DEFAULT_PERIOD,
    search_config: SearchConfig = SearchConfig(),
    legacy: bool = False,
    normalize_names: bool = False,
) -> DataFrame:
    """Run the daily steps in order and return each output table's row count and total quantity.

    Sales records in ``data_dir`` seed the sales table on the first run; workbooks from
    ``drop_folder`` are appended to it. Each step reads the previous step's stored output, so the
    search always uses today's rollup. Rollups are refreshed incrementally from new sales; the
    summary aggregates the full sales table, whose total quantity must reconcile with each rollup.
    """
    spark = run.spark
    sales = sales_table(spark, run.folder)
    targets = target_tables(run)
    posts = line_posts_table(spark, run.folder)

    run.step("opening_sales", lambda: load_opening_sales(sales, data_dir))
    run.step("workbooks", lambda: WorkbookLoader(sales, legacy).load(drop_folder))
    run.step("grain", lambda: update_grain(sales))
    grain = grain_table(sales).read()
    if normalize_names:
        grain = with_canonical_names(grain)
    run_concurrently(spark, *_build_target_steps(run, lambda: grain, targets))

    line_name = get_line_name(
        best_line(targets[BY_LINE_MONTH].read_batches(run.batch), period)
    )
    if line_name is None:
        _log.warning(
            "no line sold in %d-%02d, so there is nothing to search for", *period
        )
    inputs = read_tables(spark, data_dir, "posts", "post_details")
    run.step(
        "line_posts",
        lambda: posts.append(
            search_line_posts(line_name, *inputs, search_config), run.batch
        ),
    )

    qty_dfs = {"sales": sales.read()}
    qty_dfs |= {
        rollup.name: table.read_batches(run.batch) for rollup, table in targets.items()
    }
    summaries = {name: df.agg(row_count(), total_qty()) for name, df in qty_dfs.items()}
    top_line = lit(line_name).cast("string").alias("top_line")
    summaries["line_posts"] = posts.read_batches(run.batch).agg(row_count(), top_line)
    return union_with_label("table_name", summaries)


def target_tables(run: DailyRun) -> dict[Rollup, AppendTable]:
    """Return the four rollup target tables in the run's folder."""
    return {rollup: target_table(run.spark, run.folder, rollup) for rollup in ROLLUPS}


def load_targets(
    run: DailyRun, sales: DataFrame, targets: Mapping[Rollup, AppendTable]
) -> None:
    """Append the daily snapshot where missing, with one step per target and one scan of sales."""
    for step in _build_target_steps(
        run, lambda: materialize(aggregate_to_monthly_grain(sales)), targets
    ):
        step()


def _build_target_steps(
    run: DailyRun,
    compute_grain: Callable[[], DataFrame],
    targets: Mapping[Rollup, AppendTable],
) -> list[Callable[[], None]]:
    """Build one load step per target.

    The grain is computed lazily and memoized, so rerunning a completed day reads no sales.
    """
    get_grain = cache(compute_grain)

    def load_rollup(rollup: Rollup) -> None:
        targets[rollup].append(rollup.of_grain(get_grain()), run.batch)

    return [
        partial(run.step, rollup.name, partial(load_rollup, rollup))
        for rollup in targets
    ]
