"""Post searches that return the latest matches, breaking ties by the lowest post ID."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, concat, desc, lit

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.functions.text import contains_ignore_case
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.rollups.best_sellers import best_lines
from shelfpulse.schemas import BIGINT, BOOLEAN, STRING, TIME, struct
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable
from shelfpulse.social.posts import RETAILER, flat_columns, mentions

LINE_POSTS_SCHEMA = struct(
    post_id=BIGINT,
    user_name=STRING,
    user_location=STRING,
    user_verified=BOOLEAN,
    date=TIME,
    text=STRING,
    source=STRING,
)


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and result limit for a post search."""

    language: str = "pt-br"
    retailer: str = RETAILER
    cap: int = 50

    def __post_init__(self) -> None:
        if self.cap < 1:
            raise ValueError("a search must keep at least one hit")

    def matches(self, term: Column) -> Column:
        """Match posts in the configured language whose short text contains ``term``."""
        return (col("lang") == self.language) & contains_ignore_case(
            col("short_text"), term
        )

    def is_about(self, line: Column) -> Column:
        """Match posts that mention the product line. A null line never matches."""
        return self.matches(concat(line, lit(self.retailer)))


def line_posts_table(spark: SparkSession, base_dir: str) -> AppendTable:
    """Return the append-only table of daily posts about the best-selling product line."""
    return AppendTable(spark, f"{base_dir}/line_posts", LINE_POSTS_SCHEMA)


def rank_hits(posts: DataFrame, condition: Column, limit: int) -> DataFrame:
    """Return the latest ``limit`` posts matching ``condition``, ranked within each language."""
    order = _newest_first("created_at")
    hits = (
        posts.filter(condition)
        .select("post_id", "lang", "created_at", "short_text")
        .distinct()
    )
    ranked = top_n_per_group(hits.orderBy(order).limit(limit), ["lang"], order, limit)
    return ranked.select("post_id", "rank", "created_at", "short_text")


def search_line_posts(
    line: str | None, posts: DataFrame, details: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the latest posts about one product line, flattened and with their full text."""
    hits = posts.filter(config.is_about(lit(line).cast("string"))).select(
        flat_columns()
    )
    latest_hits = hits.distinct().orderBy(_newest_first("date")).limit(config.cap)
    return with_full_text(latest_hits, details).select(LINE_POSTS_SCHEMA.names)


def search_all_line_posts(
    lines: DataFrame, posts: DataFrame, details: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the latest posts about each product line in the catalog, scanning the posts once."""
    hits = mentions(
        posts.filter(col("lang") == config.language),
        lines,
        col("author.name").alias("user_name"),
        col("created_at").alias("date"),
        retailer=config.retailer,
    )
    latest_hits = top_n_per_group(hits, ["line_id"], _newest_first("date"), config.cap)
    columns = ["line_id", "post_id", "rank", "user_name", "date", "text"]
    return with_full_text(latest_hits, details).select(columns)


def search_monthly_best_line_posts(
    monthly_line_sales: DataFrame,
    posts: DataFrame,
    details: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Return each month's latest posts about that month's best-selling product line."""
    best_sellers = materialize(best_lines(monthly_line_sales, 1).drop("rank"))
    candidates = with_period(
        posts.filter(config.matches(lit(config.retailer))), "created_at"
    )
    hits = (
        lookup_join(candidates, best_sellers, PERIOD_KEYS)
        .filter(config.is_about(col("line")))
        .select("post_id", *best_sellers.columns, "created_at")
        .distinct()
    )
    latest_hits = top_n_per_group(
        hits, PERIOD_KEYS, _newest_first("created_at"), config.cap
    )
    return with_full_text(latest_hits.drop("created_at"), details)


def with_full_text(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Add the full ``text`` to a small set of posts, or null if a post has no detail record.

    A left join cannot broadcast its left side, so the details are first filtered to the matching
    post IDs with a semi join. This scans the details table without shuffling it.
    """
    hits = materialize(hits)
    matched_details = lookup_join(
        details, hits.select("post_id"), ["post_id"], "left_semi"
    )
    texts = matched_details.select("post_id", col("full_text").alias("text")).distinct()
    return hits.join(texts, "post_id", "left")


def _newest_first(timestamp_col: str) -> list[Column]:
    return [desc(timestamp_col), asc("post_id")]
