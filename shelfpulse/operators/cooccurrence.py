"""Item similarity based on co-occurrence in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfpulse.operators.joins import lookup_join
from shelfpulse.sinks.scratch import materialize


def find_similar_items(
    df: DataFrame, basket_col: str, item_col: str, min_support: int, max_ratio: int
) -> DataFrame:
    """Return (``item``, ``other``) pairs that meet the support and similarity thresholds.

    A pair must share at least ``min_support`` baskets and have a Jaccard similarity of at least
    ``1 / max_ratio``.

    ``df`` has one row per basket and item and is read twice. Each basket must fit in a single row
    (e.g. the tags of a post). To limit candidate pairs, infrequent items are pruned, identical
    baskets are aggregated, and an item is paired only with items at most ``max_ratio`` times as
    frequent.
    """
    item_counts = df.groupBy(item_col).agg(count("*").alias("baskets"))
    entry = struct("baskets", col(item_col).alias("item"))
    distinct_baskets = (
        lookup_join(
            df,
            materialize(item_counts.filter(col("baskets") >= min_support)),
            [item_col],
        )
        .groupBy(basket_col)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .groupBy("entries")
        .count()
    )
    following_entries = F.slice("entries", col("position") + 2, size("entries"))
    candidates = F.filter(
        following_entries,
        lambda other: other["baskets"] <= max_ratio * col("own.baskets"),
    )
    union_size = col("own.baskets") + col("other.baskets") - col("shared")
    return (
        distinct_baskets.select("*", posexplode("entries").alias("position", "own"))
        .withColumn("other", explode(candidates))
        .groupBy("own", "other")
        .agg(F.sum("count").alias("shared"))
        .filter(
            (col("shared") >= min_support) & (max_ratio * col("shared") >= union_size)
        )
        .select(col("own.item").alias("item"), col("other.item").alias("other"))
    )
