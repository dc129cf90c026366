"""Tests for streaming jobs restarted between input file arrivals."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.rollups.targets import BY_LINE_MONTH, compute_all_rollups
from shelfpulse.schemas import POSTS, SALE_RECORDS
from shelfpulse.streaming import queries
from shelfpulse.streaming.enrichment import PostEnrichment
from shelfpulse.streaming.feeds import await_queries, for_each_batch, read_feed
from shelfpulse.streaming.hashtags import TagBursts, WeeklyTrends
from shelfpulse.streaming.mentions import HourlyMentions
from shelfpulse.streaming.sales import DailyLineTotals, LiveRollups
from tests.building import (
    make_arrow_table,
    at,
    make_detail,
    make_post,
    make_sale,
    list_parquet_files,
    write_tables,
)
from tests.comparison import column, rows


class InputDirectory:
    """A streaming source directory that receives Parquet files for one input table."""

    def __init__(self, parent: Path, table: str):
        self.table = table
        self.path = str(parent / table)
        Path(self.path).mkdir()

    def deliver(self, *records: dict) -> str:
        pq.write_table(
            make_arrow_table(self.table, records), f"{self.path}/{uuid4().hex}.parquet"
        )
        return self.path


@pytest.fixture
def sales(tmp_path):
    return InputDirectory(tmp_path, "sale_records")


@pytest.fixture
def posts(tmp_path):
    return InputDirectory(tmp_path, "posts")


@pytest.fixture
def details(tmp_path):
    return InputDirectory(tmp_path, "post_details")


def simulate_crash_before_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()


def test_sales_are_ingested_exactly_once_across_restarts_and_replay(
    spark, sales, output
):
    queries.follow_sales(
        spark, sales.deliver(make_sale(), make_sale(), make_sale(None, None)), output
    )
    simulate_crash_before_commit(output)
    sales.deliver(make_sale())
    sales.deliver(make_sale("1970-01-01", None, file_id=2))

    for _ in range(2):
        loads_df = queries.follow_sales(spark, sales.path, output, files_per_batch=1)
        assert rows(loads_df.drop("loaded_at")) == [(1, 4, 3, 1), (2, 1, None, 0)]


def test_live_rollups_recover_from_failure_between_target_writes(
    spark, tables, sales, output
):
    initial_sales = [
        make_sale("2019-10-01"),
        make_sale("2019-12-01"),
        make_sale(None, None, brand=None),
    ]
    late_sales = [make_sale("2019-10-02", 5), make_sale(None, 2, brand=None)]
    queries.follow_rollups(spark, sales.deliver(*initial_sales), output)
    files_before = list_parquet_files(output)

    failing_job = LiveRollups(spark, output)
    failing_job.targets[BY_LINE_MONTH].replace = Mock(side_effect=OSError)
    with pytest.raises(StreamingQueryException):
        failing_job.run(read_feed(spark, sales.deliver(*late_sales), SALE_RECORDS))

    totals_df = queries.follow_rollups(spark, sales.path, output)
    assert rows(totals_df) == rows(
        compute_all_rollups(tables.sales(*initial_sales, *late_sales))
    )
    assert not any(
        "month=12" in file.parts for file in list_parquet_files(output) - files_before
    )


def test_daily_totals_quarantine_sales_that_are_invalid_or_over_a_week_late(
    spark, sales, output
):
    first_batch = [
        make_sale("2018-11-04", 1, "2018-11-04"),
        make_sale("2018-11-11 23:59", 2, "2018-11-11"),
    ]
    second_batch = [
        make_sale("2018-11-04", 4, "2018-11-11 23:59:59"),
        make_sale("2018-11-04 23:59", 8, "2018-11-12"),
        make_sale("2091-01-01", 16, "2018-11-12"),
        make_sale(None, 32, "2018-11-12"),
        make_sale("2018-11-11", None, "2018-11-12", line_id=None),
    ]
    queries.follow_daily_totals(spark, sales.deliver(*first_batch), output)
    queries.follow_daily_totals(spark, sales.deliver(*second_batch), output)
    simulate_crash_before_commit(output)

    assert rows(queries.follow_daily_totals(spark, sales.path, output)) == [
        (None, date(2018, 11, 11), 1, None),
        (1, date(2018, 11, 4), 2, 5),
        (1, date(2018, 11, 11), 1, 2),
    ]
    quarantined_df = DailyLineTotals(spark, output).set_aside().select("qty", "reason")
    assert rows(quarantined_df) == [(8, "late"), (16, "invalid"), (32, "invalid")]


def test_daily_totals_include_sales_at_or_before_unix_epoch(spark, sales, output):
    sales.deliver(
        make_sale("1970-01-01", 2, "1970-01-01"),
        make_sale("0001-01-01", 3, "0001-01-01"),
    )
    totals_df = queries.follow_daily_totals(spark, sales.path, output)
    assert rows(totals_df) == [(1, date.min, 1, 3), (1, date(1970, 1, 1), 1, 2)]


def test_state_is_evicted_for_closed_days(spark, sales, output):
    december_sales = [
        make_sale(f"2019-12-{day:02d}", 1, f"2019-12-{day:02d}") for day in range(1, 31)
    ]
    stream_df = read_feed(spark, sales.deliver(*december_sales), SALE_RECORDS)
    open_days_df = DailyLineTotals(spark, output).open_days(stream_df)

    query = for_each_batch(
        open_days_df, lambda batch_df, _: batch_df.count(), output, "update"
    )
    await_queries(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 8


def test_sales_for_closed_days_are_quarantined_exactly_once(spark, sales, output):
    queries.follow_daily_totals(
        spark, sales.deliver(make_sale("2019-12-30", 1, "2019-12-30")), output
    )
    sales.deliver(
        make_sale("2019-01-01", 2, "2019-01-01"),
        make_sale("2019-12-29", 4, "2019-12-29"),
    )
    queries.follow_daily_totals(spark, sales.path, output)
    simulate_crash_before_commit(output)

    totals_df = queries.follow_daily_totals(spark, sales.path, output)
    assert sorted(column(totals_df, "qty")) == [1, 4]
    quarantined_df = DailyLineTotals(spark, output).set_aside()
    assert rows(quarantined_df.select("qty", "reason")) == [(2, "closed")]


def test_best_line_posts_are_stored_exactly_once_regardless_of_lateness(
    spark, posts, tmp_path, output
):
    data_dir = write_tables(tmp_path / "data", sale_records=[make_sale()])
    old_post = make_post(1, "2017-01-01")
    new_post = make_post(2)
    queries.follow_best_line(
        spark, posts.deliver(old_post, old_post, new_post), output, data_dir
    )
    simulate_crash_before_commit(output)
    posts.deliver(
        old_post,
        make_post(3, "2017-01-01"),
        make_post(4, lang="pt"),
        make_post(5, short_text=None),
    )

    matched_df = queries.follow_best_line(spark, posts.path, output, data_dir)
    assert rows(matched_df.select("post_id", "line")) == [
        (1, "Brumas"),
        (2, "Brumas"),
        (3, "Brumas"),
    ]


def test_hourly_counts_exclude_only_posts_collected_over_a_day_late(
    spark, tables, posts, output
):
    verified_author = {"verified": True}
    multi_line_post = make_post(
        1,
        "2018-11-04 00:59:59",
        short_text="MiniBrumasOrvalume",
        author=verified_author,
    )
    on_time_post = make_post(2, "2018-11-04", collected_at="2018-11-05")
    late_post = make_post(3, "2018-11-04", collected_at="2018-11-05 00:00:01")

    for batch in (
        [multi_line_post, late_post, make_post(4)],
        [on_time_post, multi_line_post, late_post],
    ):
        job = HourlyMentions(spark, output, tables.lines("Brumas", "MiniBrumas"))
        job.run(read_feed(spark, posts.deliver(*batch), POSTS))

    assert rows(job.read()) == [
        (1, at("2018-11-04"), 2, 1),
        (1, at("2019-12-10"), 1, 0),
        (2, at("2018-11-04"), 1, 1),
    ]
    assert column(job.late_posts.read(), "post_id") == [3]


@pytest.mark.parametrize("ahead", ["posts", "details"])
def test_enrichment_joins_details_to_posts_regardless_of_arrival_order(
    spark, posts, details, output, ahead
):
    post_records = [
        make_post(1, "1969-12-31"),
        make_post(2, "2019-01-01"),
        make_post(3, "2019-06-01"),
        make_post(4),
    ]
    detail_records = [
        make_detail(1, "1969-12-31 01:00:00", "just in time"),
        make_detail(2, "2019-01-01 01:00:01", "too late"),
        make_detail(3, "2019-06-01 00:00:01.9", None),
        make_detail(9, "2019-06-01", "without a post"),
    ]
    source_batches = [(posts, post_records), (details, detail_records)]
    source, records = source_batches[ahead == "details"]
    source.deliver(*records)
    queries.follow_long_texts(spark, posts.path, details.path, output)
    simulate_crash_before_commit(output)
    for source, records in source_batches:
        source.deliver(*records, *records)

    joined_df = queries.follow_long_texts(spark, posts.path, details.path, output)
    assert rows(joined_df.drop("user_name", "date")) == [
        (1, True, "just in time", 3600),
        (2, False, None, None),
        (3, True, None, 1),
        (4, False, None, None),
    ]


def test_enrichment_joins_records_arriving_months_out_of_order(
    spark, posts, details, output
):
    posts.deliver(make_post(1, "2019-01-01"), make_post(3))
    details.deliver(
        make_detail(2, "2019-01-01", "before its post"),
        make_detail(3, "2019-12-10", "in order"),
    )
    queries.follow_long_texts(spark, posts.path, details.path, output)

    posts.deliver(make_post(2, "2019-01-01"))
    details.deliver(make_detail(1, "2019-01-01", "after its post"))
    joined_df = queries.follow_long_texts(spark, posts.path, details.path, output)
    texts = column(joined_df.orderBy("post_id"), "text")
    assert texts == ["after its post", "before its post", "in order"]
    job = PostEnrichment(spark, output)
    assert column(job.table.read().orderBy("post_id"), "text") == texts
    assert job.unclaimed.read().isEmpty()


def test_only_posts_within_one_hour_join_window_remain_pending(
    spark, posts, details, output
):
    for post in (make_post(1, "2019-12-31 23:30"), make_post(2, "2019-01-01")):
        queries.follow_long_texts(spark, posts.deliver(post), details.path, output)
    job = PostEnrichment(spark, output)
    assert column(job.table.read().filter("settled_in IS NULL"), "post_id") == [1]

    details.deliver(
        make_detail(1, "2020-01-01 00:10", "next year"), make_detail(9, "2020-01-01")
    )
    queries.follow_long_texts(spark, posts.path, details.path, output)
    assert rows(job.table.read().select("text", "settled_in")) == [
        (None, 1),
        ("next year", 2),
    ]
    assert column(job.unclaimed.read(), "detail_id") == [9]


def test_late_posts_update_weekly_rankings_exactly_once(spark, posts, output):
    initial_post = make_post(1, "2019-12-31 23:59:59", ["b", "B", None])
    posts.deliver(initial_post, make_post(2, "2019-12-01", ["z"]))
    queries.follow_trends(spark, posts.path, output, count=1)

    posts.deliver(
        initial_post,
        make_post(3, "2020-01-01", ["c"]),
        make_post(4, "2019-12-30", ["C"]),
    )
    failing_job = WeeklyTrends(spark, output, count=1)
    failing_job.ranking.replace = Mock(side_effect=OSError)
    with pytest.raises(StreamingQueryException):
        failing_job.run(read_feed(spark, posts.path, POSTS))

    ranking = rows(queries.follow_trends(spark, posts.path, output, count=1))
    expected_top_tags = (
        [("z", 1)] * 7 + [("c", 1), ("b", 1)] + [("c", 2)] * 5 + [("b", 1), ("c", 1)]
    )
    assert [row[2:] for row in ranking] == expected_top_tags
    assert (ranking[0][0], ranking[-1][0]) == (date(2019, 11, 25), date(2020, 1, 1))


def test_late_post_merges_two_bursts_with_gaps_of_exactly_three_days(
    spark, posts, output
):
    timestamps = ["2019-11-27", "2019-11-28", "2019-12-04", "2019-12-07 00:00:01"]
    initial_posts = [
        make_post(post_id, timestamp, ["natal"])
        for post_id, timestamp in enumerate(timestamps)
    ]
    assert (
        rows(queries.follow_bursts(spark, posts.deliver(*initial_posts), output)) == []
    )

    late_post = make_post(9, "2019-12-01", ["NATAL"], author={"verified": True})
    queries.follow_bursts(spark, posts.deliver(late_post, initial_posts[0]), output)
    simulate_crash_before_commit(output)
    assert rows(queries.follow_bursts(spark, posts.path, output)) == [
        ("natal", at("2019-11-27"), at("2019-12-04"), 4, 1)
    ]


def test_late_post_rewrites_only_the_month_partition_of_its_burst(spark, posts, output):
    historical_posts = [
        make_post(month, f"2019-{month:02d}-15", ["natal", "other"])
        for month in range(1, 7)
    ]
    queries.follow_bursts(spark, posts.deliver(*historical_posts), output)
    bursts_path = TagBursts(spark, output).bursts.path
    files_before = list_parquet_files(bursts_path)

    posts.deliver(
        make_post(8, "2019-02-16", ["natal"]), make_post(9, "2019-06-16", ["natal"])
    )
    bursts_df = queries.follow_bursts(spark, posts.path, output, least_posts=1)

    assert sorted(column(bursts_df, "post_count")) == [*[1] * 10, 2, 2]
    assert {
        file.parent.name for file in list_parquet_files(bursts_path) - files_before
    } == {"month=2", "month=6"}
