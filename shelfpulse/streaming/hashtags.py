"""Streaming hashtag aggregations. Posts may arrive out of order or arbitrarily late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    lit,
    to_date,
)
from pyspark.sql.types import ArrayType

from shelfpulse.functions.dates import (
    PERIOD_KEYS,
    Period,
    epoch_seconds,
    period_isin,
    with_period,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.spans import merge_intervals
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.schemas import BIGINT, BOOLEAN, DATE, INT, PERIOD, STRING, TIME, struct
from shelfpulse.sinks.merges import add_totals
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import VersionedTable
from shelfpulse.social.posts import tags_column
from shelfpulse.streaming.deliveries import DeduplicatingSink
from shelfpulse.streaming.feeds import await_queries, for_each_batch

_TAGGED_POST_SCHEMA = struct(
    post_id=BIGINT, created_at=TIME, verified=BOOLEAN, tags=ArrayType(STRING)
)


def select_tagged_posts(posts: DataFrame) -> DataFrame:
    """Filter to posts with hashtags and select the columns these jobs need."""
    tagged_posts = posts.filter(array_size("entities.hashtags") > 0)
    return tagged_posts.select(
        "post_id", "created_at", "author.verified", tags_column()
    )


class WeeklyTrends:
    """Maintains the top ``count`` tags for each seven-day window, sliding daily at midnight.

    Posts are counted per day and tag. A batch re-ranks only the months in which its windows start.
    """

    _DAYS = 7

    def __init__(self, spark: SparkSession, base_dir: str, count: int = 5):
        self.home = f"{base_dir}/weekly_trends"
        self.count = count
        self.posts = DeduplicatingSink(spark, f"{self.home}/posts", _TAGGED_POST_SCHEMA)
        daily_schema = struct(PERIOD, day=DATE, tag=STRING, post_count=BIGINT)
        self.daily = VersionedTable(
            spark, f"{self.home}/daily", daily_schema, PERIOD_KEYS
        )
        ranking_schema = struct(
            PERIOD, window_start=DATE, rank=INT, tag=STRING, post_count=BIGINT
        )
        self.ranking = VersionedTable(
            spark, f"{self.home}/ranking", ranking_schema, PERIOD_KEYS
        )

    def run(self, posts: DataFrame) -> None:
        await_queries(
            for_each_batch(
                select_tagged_posts(posts), self.apply, f"{self.home}/progress"
            )
        )

    def apply(self, posts: DataFrame, batch_id: str) -> None:
        new_posts = self.posts.admit(posts, batch_id).withColumn(
            "day", to_date("created_at")
        )
        post_tags = new_posts.select(
            "day", explode("tags").alias("tag"), lit(1).alias("post_count")
        )
        add_totals(self.daily, with_period(post_tags, "day"), ["post_count"], batch_id)
        if months := self.ranking.partitions_of(self._with_weeks(new_posts)):
            self.ranking.replace(self._rank(months), batch_id)

    def read(self) -> DataFrame:
        return self.ranking.read().drop(*PERIOD_KEYS)

    def _with_weeks(self, df: DataFrame) -> DataFrame:
        window_starts = array(
            *[date_sub("day", offset) for offset in range(self._DAYS)]
        )
        return with_period(
            df.withColumn("window_start", explode(window_starts)), "window_start"
        )

    def _rank(self, months: set[Period]) -> DataFrame:
        """Rank tags in windows starting in ``months``. Windows can extend into the next month."""
        next_months = {(year + month // 12, month % 12 + 1) for year, month in months}
        counts = (
            self._with_weeks(self.daily.read(months | next_months))
            .filter(period_isin(months))
            .groupBy("window_start", "tag")
            .agg(F.sum("post_count").alias("post_count"))
        )
        top_tags = top_n_per_group(
            counts, ["window_start"], [desc("post_count"), "tag"], self.count
        )
        return with_period(top_tags, "window_start")


class TagBursts:
    """Detects bursts: per-tag sessions in which consecutive posts are at most ``max_gap`` apart.

    Bursts of every size are stored, partitioned by end month, because a late post can extend a
    small burst or merge two. A batch recomputes only its own tags' bursts within ``max_gap`` of its
    time range, and rewrites only the partitions that changed.
    """

    _AMOUNTS = ("post_count", "verified_count")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_gap: timedelta = timedelta(hours=72),
    ):
        self.home = f"{base_dir}/tag_bursts"
        self.silence = max_gap
        self.posts = DeduplicatingSink(spark, f"{self.home}/posts", _TAGGED_POST_SCHEMA)
        count_fields = dict.fromkeys(self._AMOUNTS, BIGINT)
        schema = struct(PERIOD, tag=STRING, first_at=TIME, last_at=TIME, **count_fields)
        self.bursts = VersionedTable(spark, f"{self.home}/bursts", schema, PERIOD_KEYS)

    def run(self, posts: DataFrame) -> None:
        await_queries(
            for_each_batch(
                select_tagged_posts(posts), self.apply, f"{self.home}/progress"
            )
        )

    def apply(self, posts: DataFrame, batch_id: str) -> None:
        new_posts = self.posts.admit(posts, batch_id)
        lower_bound = F.min("created_at") - lit(self.silence)
        first_month = tuple(
            new_posts.agg(F.year(lower_bound), F.month(lower_bound)).first()
        )
        if None in first_month or self.bursts.has(batch_id):
            return
        intervals = materialize(self._short_spans(new_posts))
        candidates = self.bursts.read(
            {month for month in self.bursts.partitions() if month >= first_month}
        )
        affected = materialize(self._within_reach(candidates, intervals))
        merged = merge_intervals(
            union_by_name(affected, intervals), "tag", self.silence, self._AMOUNTS
        )
        merged = materialize(with_period(merged, "last_at"))
        changed = (
            union_by_name(affected, merged)
            .groupBy(merged.columns)
            .count()
            .filter("count = 1")
        )
        months = self.bursts.partitions_of(changed)
        unaffected = self.bursts.read(months).join(
            affected, ["tag", "first_at"], "left_anti"
        )
        self.bursts.replace(
            union_by_name(unaffected, merged.filter(period_isin(months))),
            batch_id,
            months,
        )

    def read(self, min_posts: int = 3) -> DataFrame:
        """Return bursts with at least ``min_posts`` posts, including those that are still open."""
        return (
            self.bursts.read().filter(col("post_count") >= min_posts).drop(*PERIOD_KEYS)
        )

    def _within_reach(self, bursts: DataFrame, intervals: DataFrame) -> DataFrame:
        tag_bounds = intervals.groupBy("tag").agg(
            (F.min("first_at") - lit(self.silence)).alias("reach_from"),
            (F.max("last_at") + lit(self.silence)).alias("reach_to"),
        )
        joined = lookup_join(bursts, materialize(tag_bounds), ["tag"])
        return joined.filter("last_at >= reach_from AND first_at <= reach_to").select(
            bursts.columns
        )

    def _short_spans(self, posts: DataFrame) -> DataFrame:
        """Pre-aggregate posts by tag and time bucket.

        Buckets are as wide as the maximum gap, so each group always belongs to a single burst.
        """
        seconds = epoch_seconds(col("created_at"))
        bucket = floor(seconds / int(self.silence.total_seconds())).alias("stretch")
        return (
            posts.withColumn("tag", explode("tags"))
            .groupBy("tag", bucket)
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                F.count("*").alias("post_count"),
                count_if("verified").alias("verified_count"),
            )
            .drop("stretch")
        )
