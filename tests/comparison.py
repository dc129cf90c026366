"""Helpers for inspecting Spark results and comparing them with reference SQL results."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpulse.schemas import INPUT_TABLES
from shelfpulse.sources.dataset import table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB over the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    return sorted(to_tuples(df.toArrow()), key=_sort_key)


def column(df: DataFrame, name: str | int = 0) -> list:
    """Collect the values of one column, preserving row order."""
    return df.select(df[name]).toArrow()[0].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as formatted text."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def readers_of(spark: SparkSession, folder: str) -> Iterator[list[DataFrame]]:
    """Record DataFrames that read from ``folder`` and are collected, checkpointed or written."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            if any(f"/{folder}" in file for file in df.inputFiles()):
                recorded_dfs.append(df)
            return action(df)

        return wrapper

    actions = {
        name: spy_on(getattr(df_class, name)) for name in ("collect", "checkpoint")
    }
    with patch.multiple(
        df_class, write=property(spy_on(df_class.write.fget)), **actions
    ):
        yield recorded_dfs


def find_joins_before_coalesce(df: DataFrame) -> list[str]:
    """Return the joins before the first Coalesce, which a task initializes once per input split."""
    operators = re.findall(r"(?m)^\(\d+\) (\w+)", get_physical_plan(df))
    return [
        name
        for name in operators[: operators.index("Coalesce")]
        if name.endswith("Join")
    ]


def assert_same(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = rows(actual)
    expected_rows = sorted(to_tuples(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> list:
    return [
        _sort_key(value) if isinstance(value, list) else _nulls_first(value)
        for value in row
    ]


def _nulls_first(value: object) -> list:
    return [] if value is None else [value]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
