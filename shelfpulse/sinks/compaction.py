"""Compaction of the small files that repeated appends create in a partitioned table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from shelfpulse.schemas import BIGINT, struct
from shelfpulse.sinks.manifests import Partition
from shelfpulse.sinks.tables import VersionedTable

TARGET_FILE_BYTES = 64 * 1024**2


def compact(table: VersionedTable, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a table and return each partition's file count and byte size before and after.

    Compacted files can be much smaller than their inputs, in which case they are compacted again.
    """
    before, made_progress = table.file_sizes(), True
    after = before
    while made_progress and any(
        _is_fragmented(*stats, file_bytes) for stats in after.values()
    ):
        with compaction(table, file_bytes):
            prev_num_files = sum(num_files for num_files, _ in after.values())
        after = table.file_sizes()
        made_progress = (
            sum(num_files for num_files, _ in after.values()) < prev_num_files
        )
    key_types = {name: table.schema[name].dataType for name in table.partition_by}
    metric_types = dict.fromkeys(
        ["files_before", "bytes_before", "files_after", "bytes_after"], BIGINT
    )
    report = [(*key, *before.get(key, (0, 0)), *stats) for key, stats in after.items()]
    return table.spark.createDataFrame(report, struct(**key_types, **metric_types))


@contextmanager
def compaction(
    table: VersionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> Iterator[None]:
    """Stage compacted files on entry, and commit them in place of the originals on exit.

    Only partitions with more than one file per ``file_bytes``, plus one, are rewritten. Batches
    appended in the meantime are preserved, as are the names of all earlier batches.
    """
    target_file_counts = {
        partition: max(1, total_bytes // file_bytes)
        for partition, (num_files, total_bytes) in table.file_sizes().items()
        if _is_fragmented(num_files, total_bytes, file_bytes)
    }
    if not target_file_counts:
        yield
        return

    def compact_partition(partition: Partition, df: DataFrame) -> DataFrame:
        if target_file_counts[partition] == 1:
            return df.coalesce(1)
        # Hash row values and the input partition ID so task retries produce the same files.
        keyed_df = df.withColumn("_file", xxhash64(*df.columns, spark_partition_id()))
        return keyed_df.repartition(target_file_counts[partition], "_file").drop(
            "_file"
        )

    with table.rewriting(target_file_counts, compact_partition):
        yield


def _is_fragmented(num_files: int, total_bytes: int, file_bytes: int) -> bool:
    return num_files > 1 + total_bytes // file_bytes
