"""Parquet tables with atomic, idempotent writes.

Each write has a batch name, such as the run date. Spark writes the batch to a hidden staging
folder, which is committed by a single rename to ``batch=<number>-<mode>-<name>``. Failed writes are
therefore never visible, and the folder names act as a commit log used to detect and skip duplicate
batches. Committed files are never modified or deleted.

Each batch of a partitioned table also stores a manifest of the table's current folders, so a reader
lists one folder and reads one file regardless of the history length.

Like a streaming checkpoint, a table requires a file system with atomic folder renames. Appends may
run concurrently with a file rewrite; a replace fails if the table changed during the write.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from shelfpulse.sinks import files
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.manifests import Manifest, Partition, has_manifest

_APPEND = "append"
_REPLACE = "replace"
_REWRITE = "rewrite"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Takes a partition and its existing rows, and returns the replacement rows.
PartitionRewrite = Callable[[Partition, DataFrame], DataFrame]


class _Batch(NamedTuple):
    folder: str
    mode: str
    name: str


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema`` by name. Missing columns become null; extra columns and overflows fail."""
    schema_columns = {name.lower() for name in schema.names}
    extra_columns = [name for name in df.columns if name.lower() not in schema_columns]
    if extra_columns:
        raise ValueError(
            f"columns {extra_columns} are not among the table's columns {schema.names}"
        )
    return df.to(schema.toNullable())


def resolve_batch_name(batch: str | None) -> str:
    """Validate that the batch name is safe in paths and SQL, or generate one if none is given."""
    if batch and not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
        raise ValueError(
            f"batch name {batch!r} may hold only letters, digits and '_.-'"
        )
    return batch or uuid4().hex


class AppendTable:
    """An append-only table whose folder can be read directly by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        """``partition_by`` lists low-cardinality integer columns, such as year and month."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def append(self, df: DataFrame, batch: str | None = None) -> bool:
        """Append ``df``, creating the table if needed. Return False if the batch already exists."""
        return self._publish(self._arranged(df), _APPEND, resolve_batch_name(batch))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        Return an empty DataFrame if the table does not exist yet.
        """
        history = self._history()
        manifest = self._manifest(history)
        selected = manifest if partitions is None else manifest.only(partitions)
        return self._scan(self._folders(history, selected))

    def read_batches(self, *batches: str) -> DataFrame:
        """Read the rows written by the named batches."""
        batch_names = set(batches)
        return self._scan(
            batch.folder for batch in self._history() if batch.name in batch_names
        )

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first, excluding file rewrites."""
        return [batch.name for batch in self._history() if batch.mode != _REWRITE]

    def has(self, batch: str) -> bool:
        return batch in self.batches()

    def partitions(self) -> set[Partition]:
        """Return the partitions written so far."""
        return set(self._manifest(self._history()).batches)

    def file_sizes(self) -> dict[Partition, tuple[int, int]]:
        """Return the current file count and total bytes for each partition that has files."""
        history = self._history()
        if not (folders := self._folders(history, self._manifest(history))):
            return {}
        files_df = self.spark.read.load(
            list(map(files.literal, folders)), "binaryFile", recursiveFileLookup=True
        )
        subfolder = regexp_extract(
            "path", f"((/[^/]+){{{len(self.partition_by)}}})/[^/]+$", 1
        )
        sizes = files_df.groupBy(subfolder).agg(F.count("*"), F.sum("length")).collect()
        return {
            self._partition_at(folder): (count, size) for folder, count, size in sizes
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        if not self.partition_by:
            return {()}
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def _history(self) -> list[_Batch]:
        """Return the committed batches, indexed by batch number."""
        names = [
            name
            for name in files.names(self.spark, self.path)
            if name.startswith("batch=")
        ]
        if names and not names[-1].startswith(f"batch={len(names) - 1:08d}-"):
            raise RuntimeError(
                f"{self.path} lacks a batch folder, or two writers took one number"
            )
        return [
            _Batch(f"{self.path}/{name}", *name.split("-", 2)[1:]) for name in names
        ]

    def _manifest(self, history: Sequence[_Batch]) -> Manifest:
        if (
            history
            and self.partition_by
            and has_manifest(self.spark, history[-1].folder)
        ):
            return Manifest.read(self.spark, history[-1].folder)
        batches_by_partition: dict[Partition, list[int]] = {}
        for batch_number, batch in enumerate(history):
            for partition in self._partitions_in(batch.folder):
                if batch.mode == _REPLACE:
                    batches_by_partition.pop(partition, None)
                batches_by_partition.setdefault(partition, []).append(batch_number)
        return Manifest(batches_by_partition)

    def _folders(self, history: Sequence[_Batch], manifest: Manifest) -> list[str]:
        return [
            f"{history[batch_number].folder}/{self._subfolder(partition)}".rstrip("/")
            for partition, batch_numbers in manifest.batches.items()
            for batch_number in batch_numbers
        ]

    def _partitions_in(self, batch_folder: str) -> list[Partition]:
        if not self.partition_by:
            return [()]
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return list(
            map(self._partition_at, files.matching(self.spark, batch_folder, pattern))
        )

    def _partition_at(self, folder: str) -> Partition:
        _, *segments = folder.rsplit("/", len(self.partition_by))
        values = (segment.partition("=")[2] for segment in segments)
        return tuple(
            None if value == _NULL_PARTITION else int(value) for value in values
        )

    def _subfolder(self, partition: Partition) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        folders = sorted(folders)
        if not folders:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(files.literal, folders)).select(self.schema.names)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file and skewed ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _publish(
        self,
        df: DataFrame,
        mode: str,
        batch: str,
        replaced_partitions: Iterable[Partition] = (),
    ) -> bool:
        history = self._history()
        if any(committed.name == batch for committed in history):
            return False
        writer = (
            conform_to_schema(df, self.schema)
            .write.mode("append")
            .partitionBy(*self.partition_by)
        )
        with self._staging() as staging:
            writer.parquet(staging.path)
            for partition in replaced_partitions:
                files.make_folder(
                    self.spark, f"{staging.path}/{self._subfolder(partition)}"
                )
            new_history = self._history()
            if any(
                mode == _REPLACE or other.name == batch
                for other in new_history[len(history) :]
            ):
                raise RuntimeError(
                    f"another writer changed {self.path} during batch {batch}"
                )
            self._commit(staging, new_history, mode, batch)
        return True

    @contextmanager
    def _staging(self) -> Iterator[files.OwnedFolder]:
        staging = files.OwnedFolder(self.spark, f"{self.path}/_staging", "write")
        try:
            yield staging
        except Exception:
            staging.remove()
            raise

    def _commit(
        self,
        staging: files.OwnedFolder,
        history: Sequence[_Batch],
        mode: str,
        batch: str,
        superseded: Manifest = Manifest(),
    ) -> None:
        prefix = f"batch={len(history):08d}-"
        if self.partition_by:
            manifest = self._manifest(history)
            staged = self._partitions_in(staging.path)
            retained = manifest.without(
                manifest.only(staged) if mode == _REPLACE else superseded
            )
            retained.with_batch(len(history), staged).write(self.spark, staging.path)
        staging.rename(f"{self.path}/{prefix}{mode}-{batch}")
        # If two writers commit the same batch number, at least the later one detects the conflict.
        if (
            sum(name.startswith(prefix) for name in files.names(self.spark, self.path))
            > 1
        ):
            raise RuntimeError(
                f"another writer changed {self.path} during batch {batch}"
            )


class VersionedTable(AppendTable):
    """A table that also supports full and per-partition overwrites.

    Its folder retains earlier versions, so it must be read through this class.
    """

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        partitions: Iterable[Partition] = (),
    ) -> bool:
        """Overwrite the partitions present in ``df``. Return False if the batch already exists.

        Those listed in ``partitions`` are also overwritten, and emptied if ``df`` has no rows for
        them.
        """
        return self._publish(
            self._arranged(df), _REPLACE, resolve_batch_name(batch), partitions
        )

    def keep_only(
        self,
        df_or_filter: DataFrame | PartitionRewrite,
        partitions: Iterable[Partition],
        batch: str | None = None,
    ) -> bool:
        """Overwrite like ``replace``, for data that is mostly a filtered subset of ``partitions``.

        The data is already clustered by partition, so it is written back without a shuffle. If
        ``df_or_filter`` is a per-partition filter function, the sort is skipped as well.
        """
        batch = resolve_batch_name(batch)
        if isinstance(df_or_filter, DataFrame):
            return self._publish(df_or_filter, _REPLACE, batch, partitions)
        history = self._history()
        if any(committed.name == batch for committed in history):
            return False

        # Spark splits even a small scan across all cores; coalesce to avoid writing more files.
        def filter_partition(partition: Partition, df: DataFrame) -> DataFrame:
            return df_or_filter(partition, df.coalesce(max(1, len(df.inputFiles()))))

        with self._staging() as staging:
            self._write_each(staging, history, partitions, filter_partition)
            if self._history() != history:
                raise RuntimeError(
                    f"another writer changed {self.path} during batch {batch}"
                )
            self._commit(staging, history, _REPLACE, batch)
        return True

    @contextmanager
    def rewriting(
        self, partitions: Iterable[Partition], apply_layout: PartitionRewrite
    ) -> Iterator[None]:
        """Rewrite the current rows of ``partitions`` to new files, and commit on context exit.

        ``apply_layout`` sets the file layout of one partition and must preserve every row. Later
        appends are not affected.
        """
        with self._staging() as staging:
            sources = self._write_each(
                staging, self._history(), partitions, apply_layout
            )
            yield
            history = self._history()
            if sources.without(self._manifest(history)).batches:
                raise RuntimeError(
                    f"another writer replaced rows of {self.path} during a rewrite"
                )
            self._commit(staging, history, _REWRITE, resolve_batch_name(None), sources)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use, whose files a retention policy may expire."""
        history = self._history()
        active_folders = set(self._folders(history, self._manifest(history)))
        all_folders = (
            f"{batch.folder}/{self._subfolder(partition)}".rstrip("/")
            for batch in history
            for partition in self._partitions_in(batch.folder)
        )
        return [folder for folder in all_folders if folder not in active_folders]

    def _write_each(
        self,
        staging: files.OwnedFolder,
        history: Sequence[_Batch],
        partitions: Iterable[Partition],
        rewrite: PartitionRewrite,
    ) -> Manifest:
        """Stage each rewritten partition and return a manifest of the source folders."""
        if not self.partition_by:
            raise ValueError("only the files of a partitioned table can be rewritten")
        sources = self._manifest(history).only(partitions)

        # Write directly to the partition folder to avoid the per-task sort that partitionBy adds.
        def write_partition(partition: Partition) -> None:
            df = self._scan(self._folders(history, sources.only([partition])))
            rewritten = conform_to_schema(rewrite(partition, df), self.schema).drop(
                *self.partition_by
            )
            rewritten.write.parquet(f"{staging.path}/{self._subfolder(partition)}")

        run_concurrently(
            self.spark,
            *[partial(write_partition, partition) for partition in sources.batches],
        )
        return sources


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
