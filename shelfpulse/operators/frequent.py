"""Find a column's frequent values (heavy hitters) in a single scan using a sketch."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, share: float, error: float
) -> DataFrame:
    """Return each ``value`` in at least ``share`` of the rows, with its ``count`` and ``total``.

    ``total`` is the exact input row count, and ``count`` is accurate to within ``error * total``.
    Every value with a frequency of at least ``share`` is returned, and none below
    ``share - error``.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between 0 and the share")
    k = ceil(1 / (share - error))
    # A frequent-items sketch of size n has an error bound of 3.5 / n; target half of ``error``.
    sketch_size = lit(max(ceil(7 / error), k))
    partial_sketch = call_function("approx_top_k_accumulate", "value", sketch_size)
    merged_sketch = call_function("approx_top_k_combine", "sketch", sketch_size)
    top_k = call_function("approx_top_k_estimate", "sketch", lit(k))
    return (
        df.select(
            value.alias("value"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        # Spark fails when combining zero sketches; a constant key yields no group on empty input.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total"))
        .select(inline(top_k).alias("value", "count"), "total")
        .filter(col("count") >= (share - error / 2) * col("total"))
    )
