"""Tests for search response ingestion and the sales archive. Malformed inputs are synthetic."""

import json
from itertools import permutations
from unittest.mock import Mock

import pytest

from shelfpulse.ingest import search_pages
from shelfpulse.ingest.archive import SalesArchive
from tests.building import at, make_sale, settings, list_parquet_files
from tests.comparison import column, get_physical_plan, rows


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "old").mkdir(parents=True)
    return export_dir


def page(page_id, fetched_at, *statuses) -> dict:
    body = json.dumps({"statuses": statuses})
    return {"page_id": page_id, "fetched_at": at(fetched_at), "body": body}


def test_invalid_responses_are_quarantined_and_produce_no_rows(spark, tables, output):
    valid_page = page(1, "2019-12-01", {"id": 2**53 + 1})
    pages = [
        valid_page,
        page(2, "2019-12-01"),
        valid_page | {"page_id": 3, "body": valid_page["body"][:-1]},
        valid_page | {"page_id": 4, "body": '{"errors": [{"code": 429}]}'},
    ]
    flattened = search_pages.flatten_pages(tables.named("search_pages", *pages), output)

    assert column(flattened, "post_id") == [2**53 + 1]
    quarantine = search_pages.quarantine_table(spark, output).read()
    assert rows(quarantine.select("page_id", "outcome")) == [
        (3, "unreadable"),
        (4, "error"),
    ]


def test_field_type_mismatch_does_not_invalidate_status_or_page(tables, output):
    statuses = [{"user": "gone", "id": 1, "text": "a"}, 17, {"id": "x", "text": "c"}]
    pages = tables.named("search_pages", page(1, "2019-12-01", *statuses))
    flattened = search_pages.flatten_pages(pages, output).select(
        "position", "post_id", "text"
    )
    assert rows(flattened) == [(0, 1, "a"), (1, None, None), (2, None, "c")]


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_merge_keeps_latest_record_in_any_order_and_is_idempotent(
    spark, tables, output, order
):
    older = page(9, "2019-12-01", {"id": 7, "text": "old", "user": {"name": "Ana"}})
    newer = page(
        2, "2019-12-02", {"id": 7, "favorite_count": 1}, {"id": 7, "favorite_count": 2}
    )
    store = search_pages.SearchPostStore(spark, output)
    for index in order:
        store.merge_pages(tables.named("search_pages", [older, newer][index]))

    assert not store.merge_pages(tables.named("search_pages", older, newer))
    assert rows(store.read()) == [
        (7, None, None, 2, at("2019-12-01"), at("2019-12-02"), 2)
    ]


def test_small_merge_shuffles_only_matched_posts(spark, tables, output):
    store = search_pages.SearchPostStore(spark, output)
    statuses = [{"id": id_} for id_ in range(500)]
    store.merge_pages(tables.named("search_pages", page(1, "2019-12-01", *statuses)))
    store.table.keep_only = Mock(wraps=store.table.keep_only)

    store.merge_pages(tables.named("search_pages", page(2, "2019-12-02", statuses[7])))

    plan = get_physical_plan(store.table.keep_only.call_args.args[0])
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan
    assert rows(store.read().groupBy("page_count").count()) == [(1, 499), (2, 1)]


RECORDS = [
    make_sale(None),
    make_sale("2019-11-30", brand=None),
    make_sale("2019-12-01"),
    make_sale("2019-12-01"),
]


def test_archive_round_trips_records_and_rerun_is_idempotent(spark, tables, output):
    archive = SalesArchive(spark, output)
    records = tables.sales(*RECORDS)
    assert archive.update(records)
    files_before = list_parquet_files(output)

    assert not archive.update(records)
    assert list_parquet_files(output) == files_before
    assert rows(archive.read().drop("year", "month")) == rows(records)
    assert all(
        "/year=2019/month=11/" in file for file in archive.read((2019, 11)).inputFiles()
    )


def test_partial_archive_update_overwrites_only_changed_partitions(
    spark, tables, output
):
    archive = SalesArchive(spark, output)
    archive.update(tables.sales(*RECORDS))
    files_before = list_parquet_files(output)

    archive.update(
        tables.sales(*RECORDS[1:3], make_sale("2019-12-01", 5)), partial=True
    )

    assert [file.parent.name for file in list_parquet_files(output) - files_before] == [
        "month=12"
    ]
    assert rows(archive.contents().select("month", "row_count", "qty")) == [
        (None, 1, 1),
        (11, 1, 1),
        (12, 2, 6),
    ]


def test_full_archive_update_drops_partitions_missing_from_source(
    spark, tables, output
):
    archive = SalesArchive(spark, output)
    archive.update(tables.sales(make_sale(), make_sale("2091-12-10")))

    assert archive.update(tables.sales(make_sale(), make_sale()))
    assert not archive.update(tables.sales(make_sale(), make_sale()))
    assert rows(archive.contents().select("year", "row_count")) == [(2019, 2)]
