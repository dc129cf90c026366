"""Store indexes as self-contained segments and run batches of queries against them.

Each segment indexes a bounded subset of the rows and is stored as one Parquet row of arrays.
Searching needs no shuffle, and frequent terms or duplicate vectors are spread across all segments.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from shelfpulse.operators.stacking import union_by_name
from shelfpulse.sinks.files import literal
from shelfpulse.sinks.scratch import materialize_to_parquet

Segment = dict[str, pa.Array]
SearchFunction = Callable[[pa.Table, Iterator[Segment]], Iterator[pa.RecordBatch]]

# Rows are megabytes each, so Parquet must check its buffer sizes after every row, not every 100.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


def write_segments(segments: DataFrame, output_dir: str) -> DataFrame:
    """Write an index to a new directory and return a DataFrame that reads it back."""
    segments.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(output_dir)
    return segments.sparkSession.read.schema(segments.schema).parquet(
        literal(output_dir)
    )


def search_segments(
    index: DataFrame,
    queries: DataFrame,
    query_bytes: Column,
    block_bytes: int,
    search: SearchFunction,
    schema: str,
) -> DataFrame:
    """Run ``search`` for all ``queries`` against every segment and union the results.

    Queries are hash-partitioned into blocks of about ``block_bytes``. Blocks are broadcast one at a
    time, each requiring one scan of the index, so there is no limit on the number of queries.
    """
    total_bytes = queries.agg(F.sum(query_bytes)).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    results = []
    for block_id in range(n_blocks):
        block_queries = queries.filter(
            pmod(xxhash64(*queries.columns), n_blocks) == block_id
        )
        block = index.sparkSession.sparkContext.broadcast(block_queries.toArrow())
        results.append(
            materialize_to_parquet(
                index.mapInArrow(partial(_scan, search, block), schema)
            )
        )
        block.destroy()
    return union_by_name(*results)


def _scan(
    search: SearchFunction, block: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        {name: batch[name][row].values for name in batch.schema.names}
        for batch in batches
        for row in range(batch.num_rows)
    )
    return search(block.value, segments)
