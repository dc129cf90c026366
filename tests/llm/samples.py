"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.sources.dataset import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "ONE",
    "two  words\n\n ends with spaces  ",
    "It's 12:30, isn't it?! Éá ΟΔΟΣ  nbsp  x  😀😀 <|endoftext|>. \x00 中文",
    "again " * 3000,
    "x" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count label score block part rank length size start end value kind day".split()
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus every ``CONFLICTING_COLUMNS`` column."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the texts as rows, plus a null-ID row and a duplicate that must not affect results."""
    return [*texts.items(), (None, "a text without an id"), *list(texts.items())[-1:]]


def read_as_dict(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))
