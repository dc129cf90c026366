"""Atomic publishing of multiple tables, so readers never see a mix of versions."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.sinks import files

_RELEASE_PREFIX = "release-"


@dataclass(frozen=True)
class Release:
    """A snapshot of a set of tables, each stored as a plain Parquet folder under ``path``."""

    spark: SparkSession
    path: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the release and read it back."""
        df.write.parquet(f"{self.path}/{name}")
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(
            files.literal(f"{self.path}/{name}"), "parquet", schema
        )


def latest_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest release. It remains readable after newer releases are published."""
    if not (names := _list_releases(spark, folder)):
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return Release(spark, f"{folder}/{names[-1]}")


@contextmanager
def next_release(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a staged release, and publish it with a single rename if the block succeeds."""
    staging = files.OwnedFolder(spark, f"{folder}/_staging", "draft")
    try:
        yield Release(spark, staging.path)
        versions = [
            int(name.removeprefix(_RELEASE_PREFIX))
            for name in _list_releases(spark, folder)
        ]
        staging.rename(f"{folder}/{_RELEASE_PREFIX}{max(versions, default=0) + 1:08d}")
    except Exception:
        staging.remove()
        raise


def _list_releases(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in files.names(spark, folder) if name.startswith(_RELEASE_PREFIX)
    ]
