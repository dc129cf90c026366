"""Sum one fixed-size vector per task, such as normal equations or weight updates."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

_SCHEMA = "start long, part binary"
_VALUES_PER_CHUNK = 32_768
# Number of tasks whose chunks are combined in each first-level partial sum.
_FAN_IN = 512


def sum_partition_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``vector_fn`` to each partition of ``df`` and sum the resulting vectors.

    Vectors are split into chunks and summed on the executors in a two-level tree aggregation, so
    the driver collects only one vector of length ``size`` regardless of the number of tasks.
    """

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = vector_fn(batches).astype(dtype, copy=False)
        for start in range(0, size, _VALUES_PER_CHUNK):
            if (chunk := vector[start : start + _VALUES_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "part": [chunk.tobytes()]})

    def sum_chunks(group: pa.Table) -> pa.Table:
        # Sort so the order of additions, and hence floating-point rounding, is deterministic.
        total = sum(
            np.frombuffer(chunk, dtype) for chunk in sorted(group["part"].to_pylist())
        )
        return pa.table({"start": group["start"][:1], "part": [total.tobytes()]})

    chunk_sums = (
        df.mapInArrow(iter_chunks, _SCHEMA)
        .withColumn("tasks", floor(spark_partition_id() / _FAN_IN))
        .groupBy("start", "tasks")
        .applyInArrow(sum_chunks, _SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _SCHEMA)
    )
    total = np.zeros(size, dtype)
    for start, chunk in chunk_sums.collect():
        total[start : start + _VALUES_PER_CHUNK] = np.frombuffer(chunk, dtype)
    return total
