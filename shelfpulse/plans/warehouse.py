"""Expose stored tables to SQL users through the Spark catalog or an external database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from shelfpulse.functions.numbers import row_count
from shelfpulse.ingest.sales_table import new_sales_table, sales_table
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.rollups.targets import ROLLUPS
from shelfpulse.schemas import SALE
from shelfpulse.sinks import files
from shelfpulse.sinks.tables import AppendTable
from shelfpulse.social.search import LINE_POSTS_SCHEMA
from shelfpulse.sources.database import Database

TABLES = {"sales": SALE, **{rollup.name: rollup.schema() for rollup in ROLLUPS}}


def define_tables(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database and target tables if missing, and drop and recreate the sales table.

    The tables are external and point to the job output locations under ``folder``, so later loads
    are visible after a ``REFRESH TABLE`` and dropping a table deletes no files. The recreated sales
    table is empty and its workbook load history is reset.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}",
        name=database,
        location=files.make_folder(spark, f"{folder}/{database}.db"),
    )
    sales_name = f"{database}.sales"
    if (
        spark.catalog.tableExists(sales_name)
        and spark.catalog.getTable(sales_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{sales_name} is not an external table; dropping it would delete its rows"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER({name})", name=sales_name)
    new_sales_table(spark, folder)
    for name, schema in TABLES.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            path = files.make_folder(spark, _location(spark, folder, name))
            spark.catalog.createTable(
                f"{database}.{name}",
                path,
                "parquet",
                schema,
                recursiveFileLookup="true",
            )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row of catalog metadata per table and column, with the table's row count."""
    metadata_dfs = {}
    for name in TABLES:
        spark.catalog.refreshTable(f"{database}.{name}")
        table = spark.table(f"{database}.{name}")
        columns = [
            struct(
                lit(column_name).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
            )
            for position, (column_name, data_type) in enumerate(table.dtypes, start=1)
        ]
        metadata_dfs[name] = table.agg(row_count()).select(
            inline(array(*columns)), "row_count"
        )
    return union_with_label("table_name", metadata_dfs)


def export_table(database: Database, folder: str, name: str, target: str) -> None:
    """Append a stored table's unexported batches to the ``target`` database table."""
    schemas = TABLES | {"line_posts": LINE_POSTS_SCHEMA}
    if name not in schemas:
        raise ValueError(f"the tables that can be exported are {', '.join(schemas)}")
    table = AppendTable(
        database.spark, _location(database.spark, folder, name), schemas[name]
    )
    if not table.batches():
        raise ValueError(f"nothing has been loaded into {table.path}")
    exported_batches = database.batches(target)
    for batch in table.batches():
        if batch not in exported_batches:
            database.append(table.read_batches(batch), target, batch)


def _location(spark: SparkSession, folder: str, name: str) -> str:
    return sales_table(spark, folder).path if name == "sales" else f"{folder}/{name}"
