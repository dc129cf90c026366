"""Shared column expressions and transformations for collected posts.

The service delivers some posts and details more than once. These are exact duplicates, so
deduplication can run after filtering and projection to minimize the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfpulse.functions.text import distinct_lowercase
from shelfpulse.operators.matching import join_on_phrase
from shelfpulse.schemas import AUTHOR

# Posts mention a product line by appending the retailer's name to it, as in '#BrumasOrvalume'.
RETAILER = "orvalume"


def author_columns() -> list[Column]:
    """Return the author's profile as ``user_name``, ``user_location`` and ``user_verified``."""
    return [col("author")[field].alias(f"user_{field}") for field in AUTHOR.names]


def flat_columns() -> list[Column]:
    """Return flattened columns for a post's ID, author, ``date`` and ``source``."""
    date = col("created_at").alias("date")
    source = col("source_app").alias("source")
    return [col("post_id"), *author_columns(), date, source]


def tags_column() -> Column:
    """Return a post's listed hashtags, lowercased and deduplicated, as ``tags``."""
    return distinct_lowercase("entities.hashtags.text").alias("tags")


def mentions(
    posts: DataFrame, lines: DataFrame, *columns: Column | str, retailer: str = RETAILER
) -> DataFrame:
    """Return one row per ``post_id`` and mentioned catalog ``line_id``, with the given columns."""
    matched_posts = join_on_phrase(posts, "short_text", lines, "line", retailer)
    return matched_posts.select("line_id", "post_id", *columns).distinct()


def flatten(posts: DataFrame) -> DataFrame:
    """Return one flattened row per post, with its short text."""
    return posts.select(*flat_columns(), "lang", "short_text").distinct()


def enrich_posts(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Return one flattened row per post with its full ``text``, which is null if not fetched.

    Both sides are deduplicated on ``post_id`` first, and the join reuses that partitioning.
    """
    flat_posts = posts.select(flat_columns()).dropDuplicates(["post_id"])
    texts = details.select("post_id", col("full_text").alias("text")).dropDuplicates(
        ["post_id"]
    )
    return flat_posts.join(
        texts.withColumn("has_detail", lit(True)), "post_id", "left"
    ).select(
        *flat_posts.drop("source").columns,
        "text",
        "source",
        col("has_detail").isNotNull().alias("has_detail"),
    )
