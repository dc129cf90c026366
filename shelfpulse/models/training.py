"""Helpers that make randomized model training reproducible."""

from math import ceil

from pyspark.sql import DataFrame

from shelfpulse.sinks.scratch import materialize

SEED = 7

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 8


def repartition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition and sort so that the layout depends only on the unique ``key`` and ``num_rows``.

    MLlib seeds its sampling per partition, so a fixed seed gives reproducible results only if the
    partitioning is independent of the input's storage layout and the cluster size.
    """
    num_partitions = max(_MIN_PARTITIONS, ceil(num_rows / _ROWS_PER_PARTITION))
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))
