"""Streaming jobs that track product line mentions. Posts may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from shelfpulse.functions.dates import PERIOD_KEYS, truncate_to_hour, with_period
from shelfpulse.schemas import BIGINT, BOOLEAN, PERIOD, POSTS, STRING, TIME, struct
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.merges import add_totals
from shelfpulse.sinks.tables import VersionedTable
from shelfpulse.social.posts import RETAILER, flat_columns, mentions
from shelfpulse.social.search import SearchConfig
from shelfpulse.streaming.deliveries import DeduplicatingSink
from shelfpulse.streaming.feeds import await_queries, for_each_batch


class LinePostCollector:
    """Deduplicates and stores the posts that mention one product line."""

    _HIT = struct(
        post_id=BIGINT,
        line=STRING,
        user_name=STRING,
        user_location=STRING,
        user_verified=BOOLEAN,
        date=TIME,
        short_text=STRING,
        source=STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        line: str | None,
        config: SearchConfig = SearchConfig(),
    ):
        self.home = f"{base_dir}/line_follower"
        self.line = line
        self.search = config
        self.hits = DeduplicatingSink(
            spark, f"{self.home}/hits", self._HIT, time="date"
        )

    def run(self, posts: DataFrame) -> None:
        line = lit(self.line).cast("string")
        columns = [*flat_columns(), line.alias("line"), "short_text"]
        hits = posts.filter(self.search.is_about(line)).select(columns)
        await_queries(for_each_batch(hits, self.hits.admit, f"{self.home}/progress"))

    def read(self) -> DataFrame:
        return self.hits.read()


class HourlyMentions:
    """Counts hourly mentions of each product line in the catalog.

    Posts collected more than ``max_delay`` after creation are routed to a side table instead.
    Lateness depends on the post's own timestamps, not a watermark, so no other posts are dropped.
    """

    _MENTION = struct(line_id=BIGINT, post_id=BIGINT, created_at=TIME, verified=BOOLEAN)
    _HOUR = struct(
        line_id=BIGINT, hour_start=TIME, post_count=BIGINT, verified_count=BIGINT
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lines: DataFrame,
        retailer: str = RETAILER,
        max_delay: timedelta = timedelta(hours=24),
    ):
        self.home = f"{base_dir}/hourly_mentions"
        self.lines = lines
        self.retailer = retailer
        self.max_delay = max_delay
        self.late_posts = DeduplicatingSink(spark, f"{self.home}/late_posts", POSTS)
        self.mentions = DeduplicatingSink(spark, f"{self.home}/mentions", self._MENTION)
        self.hours = VersionedTable(
            spark, f"{self.home}/hours", struct(self._HOUR, PERIOD), PERIOD_KEYS
        )

    def run(self, posts: DataFrame) -> None:
        await_queries(for_each_batch(posts, self.apply, f"{self.home}/progress"))

    def apply(self, posts: DataFrame, batch_id: str) -> None:
        is_late = col("collected_at") > col("created_at") + lit(self.max_delay)
        run_concurrently(
            posts.sparkSession,
            lambda: self.late_posts.admit(posts.filter(is_late), batch_id),
            lambda: self._count(posts.filter(~is_late), batch_id),
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop(*PERIOD_KEYS)

    def _count(self, on_time_posts: DataFrame, batch_id: str) -> None:
        line_mentions = mentions(
            on_time_posts,
            self.lines,
            "created_at",
            "author.verified",
            retailer=self.retailer,
        )
        counts = (
            with_period(self.mentions.admit(line_mentions, batch_id), "created_at")
            .groupBy(
                "line_id",
                truncate_to_hour("created_at").alias("hour_start"),
                *PERIOD_KEYS,
            )
            .agg(
                count("*").alias("post_count"),
                count_if("verified").alias("verified_count"),
            )
        )
        add_totals(self.hours, counts, ["post_count", "verified_count"], batch_id)
