"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Skewed groups are safe because only their top rows from each input partition reach the final
    window. Spark pushes this limit down for small ``n``; for larger values, a separate step ranks
    each partition first.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = rank_and_limit(with_partition_id, *keys, "_part").drop("_part", "rank")
    return rank_and_limit(df, *keys)
