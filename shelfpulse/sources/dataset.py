"""Readers for the input tables, stored as ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a file or directory using its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale records."""
    return read_table(spark, data_dir, "sale_records")
