"""Hashtag extraction, frequency and co-occurrence analysis.

A tag is a lowercased hashtag. It counts once per post, however often the post lists it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
)

from shelfpulse.functions.text import extract_hashtags
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.cooccurrence import find_similar_items
from shelfpulse.operators.frequent import find_frequent_values
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.sinks.scratch import materialize
from shelfpulse.social.posts import RETAILER, mentions, tags_column


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per listed hashtag; null entries are dropped but count toward ``position``."""
    exploded_hashtags = posexplode("entities.hashtags.text").alias(
        "position", "hashtag"
    )
    return (
        posts.select("post_id", exploded_hashtags, "created_at")
        .filter(col("hashtag").isNotNull())
        .distinct()
        .select(
            "post_id",
            "position",
            "hashtag",
            lower("hashtag").alias("tag"),
            "created_at",
        )
    )


def post_tags(posts: DataFrame) -> DataFrame:
    """Return one row per ``post_id`` and ``tag``."""
    exploded = posts.select("post_id", explode("entities.hashtags.text").alias("tag"))
    return (
        exploded.filter(col("tag").isNotNull())
        .withColumn("tag", lower("tag"))
        .distinct()
    )


def extract_full_text_tags(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Count each tag's occurrences in a post's full text and flag whether the post lists it.

    Hashtags are extracted during the scan, so the full texts are never shuffled.
    """
    extracted_hashtags = (
        details.filter(col("full_text").contains("#"))
        .select("post_id", extract_hashtags("full_text").alias("written"))
        .dropDuplicates(["post_id"])
    )
    listed_tags = posts.select("post_id", tags_column()).dropDuplicates(["post_id"])
    tag = lower("hashtag")
    return (
        extracted_hashtags.join(listed_tags, "post_id")
        .withColumn("hashtag", explode("written"))
        .groupBy("post_id", tag.alias("tag"))
        .agg(
            count("*").alias("uses"),
            (count_if(array_contains("tags", tag)) > 0).alias("listed"),
        )
    )


def top_tags_per_line(
    posts: DataFrame, lines: DataFrame, top_n: int = 10, retailer: str = RETAILER
) -> DataFrame:
    """Return each line's top tags by post count, with their share of the line's posts.

    Every post is also counted under a null sentinel tag. That row holds the line's total and always
    ranks first, which avoids a second scan and a join when computing the shares.
    """
    tags_with_sentinel = array_append(
        coalesce("tags", array()), lit(None).cast("string")
    )
    tag_counts = (
        mentions(posts, lines, tags_column(), retailer=retailer)
        .select("line_id", explode(tags_with_sentinel).alias("tag"))
        .groupBy("line_id", "tag")
        .agg(count("*").alias("post_count"))
    )
    order_by = [desc("post_count"), asc_nulls_first("tag")]
    total_posts = F.max("post_count").over(Window.partitionBy("line_id"))
    return (
        top_n_per_group(tag_counts, ["line_id"], order_by, top_n + 1)
        .withColumns(
            {"rank": col("rank") - 1, "share": col("post_count") / total_posts}
        )
        .filter(col("tag").isNotNull())
        .select("line_id", "tag", "rank", "post_count", "share")
    )


def frequent_tags(
    posts: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find tags that make up at least ``min_share`` of all tag uses, using a fixed-size sketch.

    Counts are accurate to within ``error`` times the total uses. Every tag at or above
    ``min_share`` is reported, and none below ``min_share - error`` is.
    """
    heavy_hitters = find_frequent_values(post_tags(posts), col("tag"), min_share, error)
    return heavy_hitters.toDF("tag", "post_count", "total_uses")


def group_cooccurring_tags(
    posts: DataFrame, min_posts: int = 3, max_union_ratio: int = 10
) -> DataFrame:
    """Group frequently co-occurring tags into connected components.

    Two tags are linked if they co-occur in at least ``min_posts`` posts and their Jaccard
    similarity is at least ``1 / max_union_ratio``. Each group is identified by its smallest tag.
    """
    tag_uses = materialize(post_tags(posts))
    edges = find_similar_items(tag_uses, "post_id", "tag", min_posts, max_union_ratio)
    components = connected_components(edges, "item", "other").toDF("tag", "group_tag")
    group_sizes = components.groupBy("group_tag").agg(count("*").alias("group_size"))
    tag_counts = tag_uses.groupBy("tag").agg(count("*").alias("post_count"))
    return (
        lookup_join(components, materialize(group_sizes), ["group_tag"])
        .join(tag_counts, "tag")
        .select("tag", "group_tag", "group_size", "post_count")
    )
