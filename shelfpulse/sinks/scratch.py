"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sinks.files import OwnedFolder, literal

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = _create_temp_folder(
            spark, f"file://{tempfile.gettempdir()}", "shelfpulse"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared working folder, to be deleted on application exit."""
    return _create_temp_folder(spark, get_shared_folder(spark), "scratch")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder for a trial run."""
    return output or create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that multiple consumers do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read it back.

    Use this for iterative self-joins. A checkpoint inherits the planner's size estimate, which
    each self-join squares, whereas a Parquet scan uses the actual file size.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def written_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but delete the files on block exit; for large results."""
    spark = rows.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "scratch")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = OwnedFolder(spark, parent, label)
    folder.remove_on_exit()
    return folder.path
