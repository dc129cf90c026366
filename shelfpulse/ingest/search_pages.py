"""Jobs that process raw responses from the post search API."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftright,
    to_date,
)

from shelfpulse.operators.joins import fits_broadcast, lookup_join
from shelfpulse.schemas import BIGINT, INPUT_TABLES, INT, STRING, TIME, struct
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable, VersionedTable
from shelfpulse.sources.search_pages import (
    parse_pages,
    flatten_statuses,
    explode_statuses,
)


def quarantine_table(spark: SparkSession, base_dir: str) -> AppendTable:
    """Return the table of raw pages that have no ``statuses`` array, with their ``outcome``."""
    schema = struct(INPUT_TABLES["search_pages"], outcome=STRING)
    return AppendTable(spark, f"{base_dir}/search_page_quarantine", schema)


def flatten_pages(
    pages: DataFrame, base_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Flatten pages to one row per status, quarantining error and malformed responses."""
    parsed = materialize(parse_pages(pages))
    invalid_pages = parsed.filter(col("statuses").isNull()).drop("statuses")
    quarantine_table(pages.sparkSession, base_dir).append(invalid_pages, batch_id)
    return flatten_statuses(parsed).drop("favorite_count", "fetched_at")


def summarize_daily_outcomes(pages: DataFrame) -> DataFrame:
    """Count pages, statuses and distinct posts by fetch date and outcome."""
    return (
        explode_statuses(parse_pages(pages))
        .groupBy(to_date("fetched_at").alias("fetch_date"), "outcome")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("pages"),
            count("position").alias("statuses"),
            count_distinct("status.id").alias("distinct_posts"),
        )
    )


class SearchPostStore:
    """Table holding the latest record for each post returned by a search.

    Pages can be merged in any order and with any batching. A log of processed pages prevents
    double counting when a page is redelivered in another batch.
    """

    # Post ids increase over time, so a day's responses touch few of the 4,096 id range partitions.
    _ID_RANGE_BITS = 52
    # Ordering columns come first, so taking the max of the struct selects the latest record.
    _NEWEST = struct(
        last_seen=TIME,
        page_id=BIGINT,
        position=INT,
        user_name=STRING,
        text=STRING,
        favorite_count=BIGINT,
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = struct(
            self._NEWEST,
            post_id=BIGINT,
            first_seen=TIME,
            page_count=BIGINT,
            id_range=INT,
        )
        self.table = VersionedTable(
            spark, f"{base_dir}/found_posts", schema, ["id_range"]
        )
        self._pages = AppendTable(
            spark, f"{base_dir}/found_posts_pages", struct(page_id=BIGINT)
        )

    def merge_pages(self, pages: DataFrame) -> bool:
        """Upsert posts from unprocessed pages. Return False if those pages contain no posts."""
        # Logged pages count only once their batch commits to the table, making the update atomic.
        processed_pages = self._pages.read_batches(*self.table.batches())
        new_pages = lookup_join(pages, processed_pages, ["page_id"], "left_anti")
        updates = materialize(
            flatten_statuses(parse_pages(new_pages))
            .filter(col("post_id").isNotNull())
            .withColumnRenamed("fetched_at", "last_seen")
            .groupBy("post_id", "page_id")
            .agg(F.max(F.struct(*self._NEWEST.names)).alias("newest"))
            .select(
                "post_id",
                "newest.*",
                col("newest.last_seen").alias("first_seen"),
                lit(1).alias("page_count"),
                shiftright("post_id", self._ID_RANGE_BITS)
                .cast("int")
                .alias("id_range"),
            )
        )
        if updates.isEmpty():
            return False
        batch_id = uuid4().hex
        self._pages.append(updates.select("page_id").distinct(), batch_id)
        # Shuffle only the existing posts that have updates; copy the rest through unchanged.
        ranges = self.table.partitions_of(updates)
        existing = self.table.read(ranges)
        ids = materialize(updates.select("post_id").distinct())
        ids = broadcast(ids) if fits_broadcast(ids) else ids
        upserted = self._combine(existing.join(ids, "post_id", "left_semi"), updates)
        merged = existing.join(ids, "post_id", "left_anti").unionByName(upserted)
        return self.table.keep_only(merged, ranges, batch_id)

    def read(self) -> DataFrame:
        cols = ["user_name", "text", "favorite_count"]
        return self.table.read().select(
            "post_id", *cols, "first_seen", "last_seen", "page_count"
        )

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("id_range", "post_id")
            .agg(
                F.max(F.struct(*self._NEWEST.names)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
                F.sum("page_count").alias("page_count"),
            )
            .select("id_range", "post_id", "newest.*", "first_seen", "page_count")
        )
