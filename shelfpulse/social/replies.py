"""Reply graph analysis: threads and author influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.operators.forests import find_roots
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.pagerank import page_rank
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.sinks.scratch import materialize


def build_threads(posts: DataFrame) -> DataFrame:
    """Return each post's thread root, depth and thread size.

    A reply whose parent was not collected is treated as a root. All three values are null if a
    post's parent chain contains a cycle. Only replies are included in the root search.
    """
    nodes = materialize(posts.select("post_id", "reply_to_id").distinct())
    collected_ids = nodes.select(col("post_id").alias("reply_to_id"))
    reply_nodes = nodes.filter(all_not_null("reply_to_id"))
    edges = lookup_join(reply_nodes, collected_ids, ["reply_to_id"], "left_semi")
    replies = find_roots(edges, "post_id", "reply_to_id").toDF(
        "post_id", "root_id", "depth"
    )
    roots = nodes.join(replies, "post_id", "left_anti").selectExpr(
        "post_id", "post_id AS root_id", "0 AS depth"
    )
    reply_counts = materialize(replies.groupBy("root_id").count())
    thread_size = when(all_not_null("root_id"), coalesce("count", lit(0)) + 1)
    return lookup_join(
        union_by_name(roots, replies), reply_counts, ["root_id"], "left"
    ).select(
        "post_id", "root_id", col("depth").cast("int"), thread_size.alias("thread_size")
    )


def compute_influence(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each author's replies received and reply-graph PageRank, excluding self-replies."""
    authored_posts = materialize(
        posts.filter(all_not_null("author_id"))
        .select("post_id", "author_id", "reply_to_id")
        .distinct()
    )
    replies = authored_posts.filter(all_not_null("reply_to_id")).withColumnRenamed(
        "author_id", "source"
    )
    parents = authored_posts.selectExpr("post_id AS reply_to_id", "author_id AS target")
    edges = materialize(
        lookup_join(replies, parents, ["reply_to_id"])
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    authors = materialize(
        authored_posts.select(col("author_id").alias("node")).distinct()
    )
    reply_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("replies")
    )
    return (
        page_rank(authors, edges, damping)
        .join(reply_counts, "node", "left")
        .selectExpr(
            "node AS author_id", "coalesce(replies, 0) AS replies_received", "score"
        )
    )
