"""Coverage metrics for post collection: search near misses and missing full texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    floor,
    isnull,
    lit,
    to_date,
)

from shelfpulse.functions.dates import seconds_between
from shelfpulse.functions.text import contains_ignore_case, compact_text
from shelfpulse.operators.matching import join_on_phrase
from shelfpulse.social.posts import RETAILER


def count_near_misses(
    posts: DataFrame, lines: DataFrame, retailer: str = RETAILER
) -> DataFrame:
    """Count posts per line that match exactly and those that differ only in accents or spaces.

    ``recall`` is the fraction of all these posts that the exact search finds. ``retailer`` must
    not contain accents or spaces.
    """
    is_exact = contains_ignore_case(col("short_text"), concat("line", lit(retailer)))
    normalized_posts = posts.withColumn("loose_text", compact_text("short_text"))
    normalized_lines = lines.withColumn("loose_line", compact_text("line"))
    return (
        join_on_phrase(
            normalized_posts, "loose_text", normalized_lines, "loose_line", retailer
        )
        .select("line_id", "post_id", is_exact.alias("is_exact"))
        .distinct()
        .groupBy("line_id")
        .agg(
            count_if("is_exact").alias("found_posts"),
            count_if(~col("is_exact")).alias("missed_posts"),
            avg(col("is_exact").cast("int")).alias("recall"),
        )
    )


def daily_full_text_coverage(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Report posts, missing details, null texts and maximum fetch latency per collection date.

    Other jobs silently tolerate missing full text, so this report is where outages are detected.
    """
    collected = posts.select("post_id", "collected_at").dropDuplicates(["post_id"])
    fetched = details.select(
        "post_id", "fetched_at", isnull("full_text").alias("is_blank")
    )
    latency = floor(seconds_between(col("collected_at"), col("fetched_at"))).cast(
        "bigint"
    )
    return (
        collected.join(fetched.dropDuplicates(["post_id"]), "post_id", "left")
        .groupBy(to_date("collected_at").alias("collection_date"))
        .agg(
            count("*").alias("post_count"),
            count_if(isnull("fetched_at")).alias("never_fetched"),
            count_if("is_blank").alias("fetched_blank"),
            F.max(latency).alias("max_wait_seconds"),
        )
    )
