"""Helpers for building small synthetic test tables and DataFrames row by row."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.schemas import INPUT_TABLES
from shelfpulse.sources.dataset import table_path


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def make_sale(
    sold_at="2019-12-10", qty=1, loaded_at="2019-12-11 03:00", **columns
) -> dict:
    defaults = {
        "brand_id": 1,
        "brand": "Aurora",
        "line_id": 1,
        "line": "Brumas",
        "file_id": 1,
    }
    return (
        defaults
        | {"sold_at": at(sold_at), "qty": qty, "loaded_at": at(loaded_at)}
        | columns
    )


def make_post(
    post_id, created_at="2019-12-10", tags=(), collected_at=None, **columns
) -> dict:
    return {
        "post_id": post_id,
        "created_at": at(created_at),
        "collected_at": at(collected_at or created_at),
        "lang": "pt-br",
        "short_text": "amei #BrumasOrvalume",
        "source_app": "web",
        "author_id": 1,
        "author": {"name": "Ana", "location": "Recife", "verified": False},
        "entities": {"hashtags": [{"text": tag} for tag in tags]},
        "reply_to_id": None,
    } | columns


def make_detail(post_id, fetched_at, full_text="texto longo") -> dict:
    return {"post_id": post_id, "fetched_at": at(fetched_at), "full_text": full_text}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


class DataFrameFactory:
    """Create DataFrames with an input table's schema or a custom DDL schema."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def named(self, name: str, *rows: dict) -> DataFrame:
        return self._spark.createDataFrame(
            make_arrow_table(name, rows), INPUT_TABLES[name]
        )

    def sales(self, *rows: dict) -> DataFrame:
        return self.named("sale_records", *rows)

    def posts(self, *rows: dict) -> DataFrame:
        return self.named("posts", *rows)

    def lines(self, *names: str) -> DataFrame:
        return self.of("line_id bigint, line string", *enumerate(names, start=1))

    def of(self, columns: str, *rows: Sequence) -> DataFrame:
        schema = StructType.fromDDL(columns)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self._spark.createDataFrame(table, schema)


def with_failing_task(df: DataFrame, column: str = "qty") -> DataFrame:
    """Append a partition whose task raises an error, so a write fails after it has started."""
    failing_expr = when(col("id") == 0, raise_error("made-up outage")).otherwise(
        col("id")
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        failing_expr.alias(column)
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
