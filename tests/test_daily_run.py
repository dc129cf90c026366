"""Tests for the daily run, including retries and recovery after a failure."""

from datetime import date
from unittest.mock import Mock

import pytest

from shelfpulse.plans.daily import load_targets, target_tables
from shelfpulse.plans.queries import run_daily
from shelfpulse.plans.steps import DailyRun
from shelfpulse.rollups.queries import sales_by_month_load
from shelfpulse.rollups.targets import ROLLUPS, compute_all_rollups, union_rollups
from tests.building import (
    make_detail,
    with_failing_task,
    make_post,
    make_sale,
    list_parquet_files,
    write_tables,
)
from tests.comparison import column, rows
from tests.workbook_files import build_xlsx

MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        sale_records=[
            make_sale(qty=5),
            make_sale(qty=5),
            make_sale(None, None, line=None),
        ],
        posts=[
            make_post(1),
            make_post(2, short_text="VelasOrvalume"),
            make_post(3, short_text="#velasorvalume"),
        ],
        post_details=[make_detail(2, "2019-12-10")],
    )


def test_daily_run_recomputes_top_line_each_day(spark, data_dir, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    monday_summary = rows(run_daily(spark, data_dir, str(inbox), output, MONDAY))
    assert monday_summary[:2] == [
        ("line_posts", 1, None, "Brumas"),
        ("sales", 3, 10, None),
    ]

    sheet_rows = [["LINHA", "DATA_VENDA", "QTD_VENDA"], ["Velas", 43810, 11]]
    (inbox / "loja 03:00.xlsx").write_bytes(build_xlsx(sheet_rows))
    (inbox / "notes.txt").write_text("not a workbook")
    assert rows(run_daily(spark, data_dir, str(inbox), output, TUESDAY)) == [
        ("line_posts", 2, None, "Velas"),
        ("sales", 4, 21, None),
        ("sales_by_brand_line", 3, 21, None),
        ("sales_by_brand_month", 3, 21, None),
        ("sales_by_line_month", 3, 21, None),
        ("sales_by_month", 2, 21, None),
    ]
    stored = spark.read.parquet(f"{output}/line_posts").select("post_id", "text")
    assert rows(stored) == [(1, None), (2, "texto longo"), (3, None)]

    files_before = list_parquet_files(output)
    run_daily(spark, data_dir, str(inbox), output, TUESDAY)
    assert list_parquet_files(output) == files_before


def test_fold_names_merges_spelling_variants_before_selecting_top_line(
    spark, tmp_path, output
):
    records = [
        make_sale(qty=10),
        make_sale(qty=6, line="VÉLAS ", brand="aurora"),
        make_sale(line=None),
    ]
    records += [make_sale(qty=3, line="Velas")] * 2
    data_dir = write_tables(tmp_path / "data", sale_records=records)
    (inbox := tmp_path / "inbox").mkdir()

    summary = run_daily(spark, data_dir, str(inbox), output, MONDAY, fold_names=True)

    assert rows(summary)[:2] == [
        ("line_posts", 0, None, "Velas"),
        ("sales", 5, 23, None),
    ]
    assert rows(spark.read.parquet(f"{output}/sales_by_brand_line").drop("batch")) == [
        ("Aurora", None, 1),
        ("Aurora", "Brumas", 10),
        ("Aurora", "Velas", 12),
    ]


def test_empty_input_writes_empty_tables(spark, empty_dir, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    summary = run_daily(spark, empty_dir, str(tmp_path / "inbox"), output, MONDAY)
    assert rows(summary.drop("table_name")) == [(0, None, None)] * 6


def test_rerun_after_partial_failure_loads_each_target_exactly_once(
    spark, tables, output
):
    sales = tables.sales(make_sale(), make_sale(None, brand=None))
    run = DailyRun(spark, output, MONDAY)
    targets = target_tables(run)
    failing_targets = target_tables(run)
    third = ROLLUPS[2]
    failing_targets[third].append = lambda totals, batch: targets[third].append(
        with_failing_task(totals), batch
    )

    with pytest.raises(Exception, match="made-up outage"):
        load_targets(run, sales, failing_targets)
    assert [table.read().count() for table in targets.values()] == [2, 2, 0, 0]
    committed_files = list_parquet_files(targets[ROLLUPS[0]].path)

    for _ in range(2):
        load_targets(DailyRun(spark, output, MONDAY), sales, targets)
    stored = union_rollups({rollup: table.read() for rollup, table in targets.items()})
    assert rows(stored) == rows(compute_all_rollups(sales))
    assert list_parquet_files(targets[ROLLUPS[0]].path) == committed_files


def test_step_is_retried_once_and_skipped_when_finished(spark, output):
    run = DailyRun(spark, output, MONDAY)
    flaky = Mock(side_effect=[OSError, None])
    broken = Mock(side_effect=OSError)

    run.step("flaky", flaky)
    run.step("flaky", flaky)
    with pytest.raises(OSError):
        run.step("broken", broken)

    assert (flaky.call_count, broken.call_count) == (2, 2)
    assert run.is_finished("flaky")
    assert not run.is_finished("broken")
    assert not DailyRun(spark, output, TUESDAY).is_finished("flaky")
