"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.sinks.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's ``row_count`` and percentiles of ``value_col``, named ``p50`` etc.

    Values must be non-null. Uses the nearest-rank method: a percentile is the smallest value with
    at least that percentage of rows at or below it. Rows are pre-aggregated by value, and unlike
    with Spark's built-in exact percentile, no task holds an entire group.
    """
    ordered = sort_within_groups(
        df.groupBy(*keys, value_col).count(), keys, [value_col]
    )
    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(*keys).alias("group")
    group_sizes = materialize(
        ordered.rows().groupBy(group_key).agg(F.sum("count").alias("row_count"))
    )
    cumulative_counts = (
        ordered.with_running_sums(reached=col("count")).rows().select("*", group_key)
    )
    agg_exprs = [
        F.min(when(col("reached") * 100 >= col("row_count") * p, col(value_col))).alias(
            f"p{p}"
        )
        for p in percentiles
    ]
    return (
        lookup_join(cumulative_counts, group_sizes, ["group"])
        .groupBy(*keys, "row_count")
        .agg(*agg_exprs)
    )
