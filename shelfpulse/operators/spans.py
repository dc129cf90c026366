"""Merge overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``max_gap`` apart.

    ``sum_cols`` are summed across merged intervals. Each key's intervals are sorted in one task, so
    pre-aggregate events to one interval per time bucket; the time range then bounds their count.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_after_gap", col("first_at") > previous_max_end + lit(max_gap)
        )
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(key, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_span")
    )
