"""Tests for table sinks: atomic writes, idempotency, partitioning and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfpulse.schemas import BIGINT, INT, STRING, struct
from shelfpulse.sinks import files
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.merges import add_totals, upsert
from shelfpulse.sinks.scratch import (
    materialize,
    get_shared_folder,
    materialize_to_parquet,
)
from shelfpulse.sinks.tables import AppendTable, VersionedTable
from tests.building import with_failing_task, list_parquet_files
from tests.comparison import rows

SCHEMA = struct(year=INT, line=STRING, qty=BIGINT)
COLUMNS = "year int, line string, qty bigint"


@pytest.fixture
def growing(spark, output):
    return AppendTable(spark, output, SCHEMA)


@pytest.fixture
def yearly(spark, output):
    return VersionedTable(spark, output, SCHEMA, ["year"])


def test_missing_table_reads_as_empty(growing, yearly):
    for table in (growing, yearly):
        assert rows(table.read()) == []
        assert table.read().schema == SCHEMA


def test_append_matches_columns_by_name_and_preserves_existing_rows(growing, tables):
    growing.append(tables.of(COLUMNS, (2019, "a", 1)))
    growing.append(tables.of("QTY int, year int", (2, 2020)))
    assert rows(growing.read()) == [(2019, "a", 1), (2020, None, 2)]


def test_table_path_can_contain_glob_characters(spark, tables, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/loja [1] {{a}} 100%", SCHEMA, ["year"])
    table.replace(tables.of(COLUMNS, (2019, "a", 1)), "monday")
    assert table.batches() == ["monday"]
    assert rows(table.read()) == [(2019, "a", 1)]


def test_append_table_is_readable_as_plain_parquet(growing, tables):
    growing.append(tables.of(COLUMNS, (2019, "a", 1)))
    assert pq.read_table(growing.path)["qty"].to_pylist() == [1]


def test_append_rejects_unknown_columns_and_invalid_batch_names(growing, tables):
    with pytest.raises(ValueError, match="colour"):
        growing.append(tables.of("colour string", ("red",)))
    with pytest.raises(ValueError, match="batch name"):
        growing.append(tables.of(COLUMNS), "../elsewhere")


def test_cast_overflow_fails_entire_write(growing, tables):
    with pytest.raises(Exception, match="OVERFLOW"):
        growing.append(tables.of("year bigint", (2019,), (2**31,)))
    assert growing.batches() == []


def test_append_is_atomic_and_retries_are_idempotent(growing, tables):
    batch_df = tables.of(COLUMNS, (2019, "a", 1))
    with pytest.raises(Exception, match="made-up outage"):
        growing.append(with_failing_task(batch_df), "monday")
    assert rows(growing.read()) == []

    assert growing.append(batch_df, "monday")
    assert not growing.append(batch_df, "monday")
    assert rows(growing.read()) == [(2019, "a", 1)]


def test_read_ignores_orphaned_staging_files(growing, tables):
    growing.append(tables.of(COLUMNS, (2019, "a", 1)))
    tables.of(COLUMNS, (2019, "half", 1)).write.parquet(
        f"{growing.path}/_staging/write-killed"
    )
    assert rows(growing.read()) == [(2019, "a", 1)]


def test_replace_overwrites_only_written_or_specified_partitions(yearly, tables):
    yearly.replace(tables.of(COLUMNS, (None, "a", 1), (2018, "a", 2), (2019, "a", 3)))
    snapshot_df = yearly.read()
    files_before = list_parquet_files(yearly.path)

    yearly.replace(tables.of(COLUMNS, (None, "b", 4)), partitions=[(2018,)])

    assert rows(yearly.read()) == [(None, "b", 4), (2019, "a", 3)]
    assert rows(snapshot_df) == [(None, "a", 1), (2018, "a", 2), (2019, "a", 3)]
    assert len(list_parquet_files(yearly.path) - files_before) == 1
    assert len(yearly.superseded_folders()) == 2


def test_replace_supersedes_only_earlier_appends(yearly, tables):
    yearly.append(tables.of(COLUMNS, (2018, "a", 1), (2019, "a", 2)))
    yearly.replace(tables.of(COLUMNS, (2019, "b", 3)))
    yearly.append(tables.of(COLUMNS, (2019, "c", 4)), "named-replace")
    assert rows(yearly.read()) == [(2018, "a", 1), (2019, "b", 3), (2019, "c", 4)]


def test_read_prunes_unrequested_partitions(yearly, tables):
    yearly.replace(tables.of(COLUMNS, (2018, "a", 2), (2019, "a", 3)))
    (file,) = yearly.read([(2019,), (2030,)]).inputFiles()
    assert "/year=2019/" in file


def test_filesystem_calls_per_read_stay_constant_as_batch_count_grows(
    yearly, tables, monkeypatch
):
    monkeypatch.setattr(files, "_open", open_spy := Mock(wraps=files._open))
    monkeypatch.setattr(files, "matching", matching_spy := Mock(wraps=files.matching))
    call_counts = set()
    for year in range(2014, 2020):
        yearly.append(tables.of(COLUMNS, (year, "a", 1), (2013, "a", 1)))
        open_spy.reset_mock()
        matching_spy.reset_mock()
        yearly.read([(2013,)])
        call_counts.add((open_spy.call_count, matching_spy.call_count))
    assert call_counts == {(3, 0)}


def test_table_without_manifests_supports_read_and_append(yearly, tables):
    yearly.append(tables.of(COLUMNS, (2018, "a", 1), (2019, "a", 2)))
    yearly.replace(tables.of(COLUMNS, (2019, "b", 3)))
    for manifest in Path(yearly.path).glob("*/*_manifest.json*"):
        manifest.unlink()

    yearly.append(tables.of(COLUMNS, (2019, "c", 4)))
    assert rows(yearly.read()) == [(2018, "a", 1), (2019, "b", 3), (2019, "c", 4)]


def test_stale_writer_aborts_on_version_conflict(spark, yearly, tables):
    stale_writer = VersionedTable(spark, yearly.path, SCHEMA, ["year"])
    stale_writer._history = Mock(return_value=[])
    yearly.append(tables.of(COLUMNS, (2019, "first", 1)))

    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.append(tables.of(COLUMNS, (2019, "second", 2)))
    assert rows(yearly.read()) == [(2019, "first", 1)]


def test_add_totals_is_idempotent_per_batch_and_matches_null_keys(yearly, tables):
    add_totals(
        yearly, tables.of(COLUMNS, (None, None, 1), (2019, "a", None)), ["qty"], "1"
    )
    for _ in range(2):
        add_totals(
            yearly, tables.of(COLUMNS, (None, None, 2), (None, "", 5)), ["qty"], "2"
        )
    assert rows(yearly.read()) == [(None, None, 3), (None, "", 5), (2019, "a", None)]


def test_upsert_replaces_rows_with_the_same_keys(yearly, tables):
    upsert(
        yearly,
        tables.of(COLUMNS, (2019, None, 1), (2019, "a", 2)),
        ["year", "line"],
        "1",
    )
    upsert(
        yearly,
        tables.of(COLUMNS, (2019, None, 7), (2020, "a", 8)),
        ["year", "line"],
        "2",
    )
    assert rows(yearly.read()) == [(2019, None, 7), (2019, "a", 2), (2020, "a", 8)]


def test_per_partition_filter_is_idempotent_and_preserves_other_partitions(
    yearly, tables
):
    low_qty_rows = [(year, "a", 1) for year in (None, 2019, 2020)]
    yearly.append(tables.of(COLUMNS, *low_qty_rows, (2019, "b", 2)))
    partitions = [(None,), (2019,), (2021,)]

    assert yearly.keep_only(
        lambda _, partition_df: partition_df.filter("qty > 1"), partitions, "monday"
    )
    assert not yearly.keep_only(
        lambda _, partition_df: partition_df.limit(0), partitions, "monday"
    )
    assert rows(yearly.read()) == [(2019, "b", 2), (2020, "a", 1)]


def test_per_partition_filter_removes_no_rows_on_failure_or_write_conflict(
    yearly, tables
):
    def filter_with_concurrent_append(_, partition_df):
        yearly.append(tables.of(COLUMNS, (2019, "b", 2)))
        return partition_df.limit(0)

    yearly.append(tables.of(COLUMNS, (2019, "a", 1)))
    with pytest.raises(Exception, match="made-up outage"):
        yearly.keep_only(
            lambda _, partition_df: with_failing_task(partition_df), [(2019,)]
        )
    with pytest.raises(RuntimeError, match="another writer"):
        yearly.keep_only(filter_with_concurrent_append, [(2019,)])
    assert rows(yearly.read()) == [(2019, "a", 1), (2019, "b", 2)]


def test_failed_write_does_not_cancel_concurrent_write(spark, growing, tables):
    with pytest.raises(OSError):
        run_concurrently(
            spark,
            Mock(side_effect=OSError),
            lambda: growing.append(tables.of(COLUMNS, (2019, "a", 1))),
        )
    assert rows(growing.read()) == [(2019, "a", 1)]


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))

    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before
    assert all(
        checkpoint_dir in file
        for file in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
