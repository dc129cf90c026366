"""Tests for loading, refreshing and validating rollups."""

from datetime import date

import pytest

from shelfpulse.functions.numbers import row_count
from shelfpulse.rollups import loads, queries, refresh
from shelfpulse.rollups.best_sellers import best_line_of_sales, get_line_name
from shelfpulse.rollups.targets import (
    BY_BRAND_LINE,
    BY_BRAND_MONTH,
    BY_LINE_MONTH,
    BY_MONTH,
    normalized_brand_line_totals,
    aggregate_to_monthly_grain,
)
from shelfpulse.schemas import SALE_RECORDS
from shelfpulse.sinks.tables import AppendTable
from tests.building import (
    with_failing_task,
    make_sale,
    list_parquet_files,
    write_tables,
)
from tests.comparison import column, rows, to_tuples


def test_monthly_targets_are_sorted_by_code_point_nulls_first(tables, output):
    sales = tables.sales(
        *[make_sale(brand=brand) for brand in ("😀", "～", "a", "B", "", None)],
        make_sale(None, None, brand="B"),
        make_sale("2019-02-01", 2**31, brand="B"),
    )
    assert to_tuples(loads.load_rollup(sales, BY_BRAND_MONTH, output).toArrow()) == [
        (None, 2019, 12, 1),
        ("", 2019, 12, 1),
        ("B", None, None, None),
        ("B", 2019, 2, 2**31),
        ("B", 2019, 12, 1),
        ("a", 2019, 12, 1),
        ("～", 2019, 12, 1),
        ("😀", 2019, 12, 1),
    ]


def test_brand_line_target_is_sorted_by_qty_desc_nulls_last(tables, output):
    sales = tables.sales(
        *[make_sale(qty=qty, line=str(qty)) for qty in (None, -1, 5, 30)]
    )
    assert column(loads.load_rollup(sales, BY_BRAND_LINE, output), "qty") == [
        30,
        5,
        -1,
        None,
    ]


def test_load_appends_once_per_run_date_even_after_failure(tables, output):
    sales = tables.sales(make_sale())
    monday = date(2020, 1, 6)
    tuesday = date(2020, 1, 7)
    with pytest.raises(Exception, match="made-up outage"):
        loads.load_rollup(with_failing_task(sales), BY_MONTH, output, monday)

    targets = [
        loads.load_rollup(sales, BY_MONTH, output, day)
        for day in (monday, monday, tuesday)
    ]
    assert [target.count() for target in targets] == [1, 1, 2]


def test_history_preserves_point_in_time_snapshots(tables, output):
    first = date(2019, 12, 31)
    second = date(2020, 1, 1)
    records = [
        make_sale(loaded_at="2019-12-31 23:59:59"),
        make_sale(qty=2, loaded_at="2020-01-01"),
    ]
    loads.append_history(tables.sales(*records), BY_MONTH, output, [first])

    with_backdated = tables.sales(*records, make_sale(qty=4, loaded_at="2019-12-30"))
    history = loads.append_history(with_backdated, BY_MONTH, output, [first, second])
    assert rows(history) == [(first, 2019, 12, 1), (second, 2019, 12, 7)]


def test_int32_overflow_rejects_only_affected_targets(spark, tables, output):
    sales = tables.sales(make_sale(qty=2**31), make_sale(qty=-1, brand="Other"))
    summary = loads.load_int_targets(sales, output)

    assert rows(summary.select("target", "out_of_range", "stored_rows")) == [
        ("sales_by_brand_line", 1, 0),
        ("sales_by_brand_month", 1, 0),
        ("sales_by_line_month", 0, 1),
        ("sales_by_month", 0, 1),
    ]
    assert (
        column(spark.read.parquet(f"{output}/out_of_range_groups"), "brand")
        == ["Aurora"] * 2
    )
    assert (
        dict(spark.read.parquet(f"{output}/sales_by_month_int32").dtypes)["qty"]
        == "int"
    )


def test_refresh_overwrites_changed_partitions_and_clears_empty_ones(
    spark, tables, output
):
    unchanged = [make_sale("2019-10-01"), make_sale(None)]
    deleted = make_sale("2019-11-01")
    added = make_sale(None, 2)
    target = refresh.PartitionedTarget(spark, output, BY_MONTH)
    target.load(tables.sales(*unchanged, deleted), "first")
    files_before = list_parquet_files(output)

    current = tables.sales(*unchanged, added)
    changed = tables.sales(deleted, added)
    assert target.refresh(current, changed, "second")
    assert not target.refresh(current, changed, "second")

    assert rows(target.table.read()) == [(None, None, 3, True), (2019, 10, 1, False)]
    assert len(list_parquet_files(output) - files_before) == 1
    assert files_before < list_parquet_files(output)


def test_partitioned_target_rejects_non_monthly_rollup(spark, output):
    with pytest.raises(ValueError, match="no months"):
        refresh.PartitionedTarget(spark, output, BY_BRAND_LINE)


def test_incremental_merge_is_idempotent_and_atomic(spark, tables, output):
    target = refresh.IncrementalTarget(spark, output, BY_BRAND_LINE)
    target.add(tables.sales(make_sale(line=None), make_sale(line="old")), "first")
    initial_rows = rows(target.table.read())
    batch = tables.sales(make_sale(qty=None, line=None), make_sale(qty=3, line="new"))

    with pytest.raises(Exception, match="made-up outage"):
        target.add(with_failing_task(batch), "second")
    assert rows(target.table.read()) == initial_rows

    assert target.add(batch, "second")
    assert not target.add(batch, "second")
    assert rows(target.table.read().drop("brand")) == [
        (None, 1, 1, "updated"),
        ("new", None, 3, "inserted"),
        ("old", 1, 1, "kept"),
    ]


def test_update_grain_reads_only_new_batches(spark, tables, output):
    old = [make_sale(), make_sale(None, None)]
    new = [make_sale(qty=2), make_sale(line=None)]
    sales = AppendTable(spark, f"{output}/sales", SALE_RECORDS)
    sales.append(tables.sales(*old))
    refresh.update_grain(sales)
    for file in list_parquet_files(sales.path):
        file.write_bytes(b"made-up damage, which no scan could read")

    for record in new:
        sales.append(tables.sales(record))
    for _ in range(2):
        expected = aggregate_to_monthly_grain(tables.sales(*old, *new), row_count())
        assert rows(refresh.update_grain(sales)) == rows(expected)


def test_find_drift_classifies_missing_changed_and_stale_groups(tables):
    previous = tables.sales(
        make_sale(line="same"), make_sale(qty=None, line=None), make_sale(line="gone")
    )
    current = tables.sales(
        make_sale(line="same"),
        make_sale(qty=0, line=None),
        make_sale(qty=None, line="new"),
    )
    drift = refresh.find_drift(BY_LINE_MONTH, BY_LINE_MONTH.of_sales(previous), current)
    assert rows(drift.drop("year", "month")) == [
        (None, "changed", None, 0, 0),
        ("gone", "stale", 1, None, -1),
        ("new", "missing", None, None, 0),
    ]


def test_top_line_ignores_null_names_and_breaks_ties_by_name(tables):
    sales = tables.sales(
        make_sale("2019-12-01", 5, line="b"),
        make_sale("2019-12-31 23:59:59.999999", 5, line="a"),
        make_sale("2020-01-01", 9, line="b"),
        make_sale(qty=99, line=None),
        make_sale(qty=None, line="A"),
    )
    assert get_line_name(best_line_of_sales(sales, (2019, 12))) == "a"
    assert get_line_name(best_line_of_sales(sales, (2019, 11))) is None


def test_normalized_totals_use_lexicographically_smallest_spelling(tables):
    sales = tables.sales(
        *[make_sale(brand=name) for name in ("Açaí", "ACAI", "acai ", " acai", None)]
    )
    totals = normalized_brand_line_totals(sales).select("brand", "row_count")
    assert rows(totals) == [(None, 1), (" acai", 1), ("ACAI", 3)]


def test_top_line_combines_spelling_variants_when_names_are_normalized(
    spark, tmp_path, output
):
    variants = [make_sale(qty=2, line=name) for name in ("Açaí", "Açaí", "ACAI ")]
    data_dir = write_tables(
        tmp_path / "data", sale_records=[*variants, make_sale(qty=5)]
    )

    for _ in range(2):
        loaded = queries.folded_monthly_load(spark, data_dir, output, date(2020, 1, 6))

    assert rows(loaded.filter("is_top_line").select("name", "qty")) == [("Açaí", 6)]
    assert loads.target_table(spark, output, BY_LINE_MONTH).read().count() == 2
    assert get_line_name(queries.top_line(spark, data_dir, fold_names=True)) == "Açaí"
    assert get_line_name(queries.top_line(spark, data_dir)) == "Brumas"


@pytest.mark.parametrize(
    ("job", "rollup"),
    [
        (queries.rollup_delta_merge, BY_BRAND_LINE),
        (queries.rollup_period_refresh, BY_BRAND_MONTH),
    ],
)
def test_retried_incremental_runs_match_full_recomputation(
    spark, tables, tmp_path, output, job, rollup
):
    records = [
        make_sale("2019-06-01", 1, "2019-06-02"),
        make_sale("2019-12-01", 10, "2019-12-02 03:00:00.000001"),
        make_sale("2019-06-01", 100, "2019-12-02 03:00:00.000002"),
        make_sale(None, 1000, "2020-01-05", line="Velas"),
    ]
    for count, since in [
        (2, date(2019, 7, 1)),
        (3, date(2019, 7, 1)),
        (4, date(2019, 12, 1)),
    ]:
        data_dir = write_tables(tmp_path / str(count), sale_records=records[:count])
        expected = rows(rollup.of_sales(tables.sales(*records[:count])))
        for _ in range(2):
            assert (
                rows(job(spark, data_dir, output, since).select(*rollup.keys, "qty"))
                == expected
            )


def test_check_target_compares_latest_snapshot_with_source(spark, tmp_path, output):
    initial_dir = write_tables(tmp_path / "monday", sale_records=[make_sale()])
    updated_dir = write_tables(
        tmp_path / "later", sale_records=[make_sale(), make_sale(qty=2)]
    )
    for run_date in (date(2020, 1, 6), date(2020, 1, 7)):
        queries.sales_by_month_load(spark, initial_dir, output, run_date)

    assert rows(queries.check_target(spark, initial_dir, output, BY_MONTH.name)) == []
    drift = queries.check_target(spark, updated_dir, output, BY_MONTH.name)
    assert rows(drift) == [(2019, 12, "changed", 1, 3, 2)]
