"""File and folder operations on any file system available through Spark's Hadoop configuration."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, URL-encoded URI, matching Spark's file scan metadata."""
    fs, hadoop_path = _open(spark, path)
    _, qualified_path = _open(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return [path.rpartition("/")[2] for path in _entry_paths(spark, entries)]


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _open(spark, f"{literal(folder)}/{pattern}")
    return _entry_paths(spark, fs.globStatus(hadoop_path))


def _entry_paths(spark: SparkSession, entries) -> list[str]:
    """Return sorted entry paths, fetched as one string to avoid a ~1 ms Py4J call per entry."""
    if not entries:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    joined = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return sorted(joined.split("\0"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _open(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return fs.makeQualified(hadoop_path).toString()


class OwnedFolder:
    """A uniquely named folder created by this run, and therefore safe to move or delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._spark = spark
        self._store, self._location = _open(spark, self.path)
        make_folder(spark, self.path)

    def rename(self, path: str) -> None:
        _, target = _open(self._spark, path)
        if self._store.exists(target) or not self._store.rename(self._location, target):
            raise OSError(f"cannot move {self.path} to {path}")
        self.path, self._location = path, target

    def remove(self) -> None:
        self._store.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._store.deleteOnExit(self._location)
