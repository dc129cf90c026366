"""Helpers for reading a directory as a stream and running streaming queries.

Each job processes the available files and then stops, so it can be scheduled at any interval. Its
checkpoint is stored alongside its tables, and the next run resumes from it.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfpulse.functions.dates import start_of_day, seconds_between

# By default Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"
_ONE_SECOND = timedelta(seconds=1)


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, oldest first. Files must be immutable."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def event_time(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp for watermarking, shifting year 1 to 1970.

    Spark's watermark starts in 1970 and would drop earlier records, and a plain cast would be
    affected by daylight saving time in the session time zone.
    """
    return timestamp_seconds(
        seconds_between(start_of_day(date.min) - _ONE_SECOND, timestamp)
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch ID that is stable across replays."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, str(batch_id))
    )
    return _start_query(writer.outputMode(mode), checkpoint_dir)


def append_to_files(
    stream: DataFrame, path: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append to a Parquet directory. Spark's file sink logs committed batches and skips replays."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint_dir
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available files. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start_query(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
