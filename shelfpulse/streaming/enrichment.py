"""Join the post stream with the stream of full texts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    to_date,
    when,
)

from shelfpulse.functions.dates import PERIOD_KEYS, seconds_between, with_period
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.schemas import BIGINT, INT, PERIOD, STRING, TIME, struct
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import VersionedTable
from shelfpulse.streaming.feeds import await_queries, for_each_batch

_POST_SCHEMA = struct(post_id=BIGINT, user_name=STRING, date=TIME, collected_at=TIME)
_TEXT_SCHEMA = struct(detail_id=BIGINT, fetched_at=TIME, text=STRING)
_PENDING_PARTITION = (None,)
# How far back to search for the post of a text that missed its deadline, only to discard the text.
_LOOKBACK = timedelta(days=7)


class PostEnrichment:
    """Enriches each post with its full text, if fetched within ``timeout`` of its collection.

    The output table holds the join result for every post received. A post is finalised when its
    text arrives or either stream passes its deadline, and is then partitioned by that batch ID.
    Pending posts share one small partition. Texts that arrive before their post are buffered in a
    side table, partitioned by month, and removed when the post arrives.

    State is kept in tables without a watermark, so rows may be out of order or arbitrarily late.
    A matching text for a timed-out post causes that post's partition to be rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        timeout: timedelta = timedelta(hours=1),
    ):
        self.home = f"{base_dir}/post_enrichment"
        self.patience = timeout
        schema = struct(_POST_SCHEMA, _TEXT_SCHEMA, settled_in=INT)
        self.table = VersionedTable(spark, f"{self.home}/posts", schema, ["settled_in"])
        self.unclaimed = VersionedTable(
            spark,
            f"{self.home}/unclaimed_texts",
            struct(_TEXT_SCHEMA, PERIOD),
            PERIOD_KEYS,
        )

    def run(self, posts: DataFrame, details: DataFrame) -> None:
        posts = posts.selectExpr(
            "post_id", "author.name AS user_name", "created_at AS date", "collected_at"
        )
        texts = details.selectExpr(
            "post_id AS detail_id", "fetched_at", "full_text AS text"
        )
        await_queries(
            for_each_batch(
                union_by_name(posts, texts), self._store, f"{self.home}/progress"
            )
        )

    def read(self) -> DataFrame:
        """Return all posts received so far. Pending posts have a null ``text``."""
        wait_seconds = floor(seconds_between(col("collected_at"), col("fetched_at")))
        return self.table.read().select(
            "post_id",
            "user_name",
            "date",
            col("fetched_at").isNotNull().alias("has_detail"),
            "text",
            wait_seconds.cast("bigint").alias("wait_seconds"),
        )

    def _store(self, events: DataFrame, batch_id: str) -> None:
        """Write posts before updating the text buffer, so a retried batch still finds its texts."""
        events = materialize(events.distinct())
        min_event_time = _time_literal(
            events, F.min(coalesce("collected_at", "fetched_at"))
        )
        # Duplicates share the original's timestamp, so older files can be pruned using statistics.
        is_recent = col("collected_at") >= min_event_time - lit(
            self.patience + _LOOKBACK
        )
        posts = events.filter("post_id IS NOT NULL").select(_POST_SCHEMA.names)
        new_texts = events.filter("detail_id IS NOT NULL").select(_TEXT_SCHEMA.names)
        months = self.unclaimed.partitions_of(self._with_fetch_months(events))
        buffered_texts = self.unclaimed.read(months).select(_TEXT_SCHEMA.names)
        texts = materialize(buffered_texts.union(new_texts).distinct())
        if not self.table.has(batch_id):
            self._store_posts(
                posts, texts, self.table.read().filter(is_recent), batch_id
            )
        stored_ids = (
            self.table.read().filter(is_recent).selectExpr("post_id AS detail_id")
        )
        matched_ids = lookup_join(
            stored_ids, texts.select("detail_id"), ["detail_id"], "left_semi"
        )
        unmatched = with_period(
            texts.join(matched_ids, "detail_id", "left_anti"), "fetched_at"
        )
        self.unclaimed.replace(unmatched, batch_id, months)

    def _store_posts(
        self, incoming: DataFrame, texts: DataFrame, recent: DataFrame, batch_id: str
    ) -> None:
        is_on_time = col("fetched_at").between(col("collected_at"), self._deadline())
        join_condition = (col("post_id") == col("detail_id")) & is_on_time
        unmatched = recent.filter("fetched_at IS NULL").drop(*_TEXT_SCHEMA.names)
        affected_partitions = self.table.partitions_of(
            unmatched.join(texts, join_condition, "left_semi")
        )
        stored = self.table.read(affected_partitions | {_PENDING_PARTITION})

        duplicates = lookup_join(
            recent, incoming.select("post_id"), ["post_id"], "left_semi"
        )
        new_posts = incoming.join(duplicates, "post_id", "left_anti")
        to_enrich = union_by_name(
            stored.filter("fetched_at IS NULL").drop(*_TEXT_SCHEMA.names), new_posts
        )
        max_event_time = _time_literal(
            union_by_name(recent, incoming, texts),
            F.max(greatest("collected_at", "fetched_at")),
        )
        is_finalised = col("fetched_at").isNotNull() | (
            self._deadline() < max_event_time
        )
        settled_in = coalesce("settled_in", when(is_finalised, int(batch_id)))
        joined = to_enrich.join(texts, join_condition, "left").withColumn(
            "settled_in", settled_in
        )
        self.table.replace(
            union_by_name(stored.filter("fetched_at IS NOT NULL"), joined),
            batch_id,
            [_PENDING_PARTITION],
        )

    def _deadline(self) -> Column:
        return col("collected_at") + lit(self.patience)

    def _with_fetch_months(self, events: DataFrame) -> DataFrame:
        """Return each text's fetch month and the months covered by each post's fetch window."""
        start, end = (
            coalesce("fetched_at", bound)
            for bound in ("collected_at", self._deadline())
        )
        days = sequence(to_date(start), to_date(end))
        return with_period(events.select(explode(days).alias("day")), "day")


def _time_literal(df: DataFrame, agg_expr: Column) -> Column:
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast(TIME)
