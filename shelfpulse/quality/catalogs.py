"""Reconcile sales with the brand and line master data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    when,
)

from shelfpulse.functions.dates import EPOCH, start_of_day
from shelfpulse.functions.numbers import row_count
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.schemas import BIGINT, BOOLEAN, STRING, TIME, struct
from shelfpulse.sinks.merges import merge
from shelfpulse.sinks.tables import VersionedTable


def find_catalog_mismatches(
    sales: DataFrame, brands: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the (id, name) pairs in ``sales`` that have no matching catalog entry.

    ``problem`` is the first applicable of 'no_id', 'unknown_id', 'no_name' and 'other_name'.
    """
    catalogs = {"brand": brands, "line": lines}
    catalog_entries = union_with_label(
        "dimension",
        {
            dim: df.select(_id_and_name_columns(dim, "catalog_name"))
            for dim, df in catalogs.items()
        },
    )
    dim_structs = [
        F.struct(lit(dim).alias("dimension"), *_id_and_name_columns(dim))
        for dim in catalogs
    ]
    grouped = sales.select(inline(array(*dim_structs))).groupBy(
        "dimension", "id", "name"
    )
    problem = (
        when(col("id").isNull(), "no_id")
        .when(col("catalog_name").isNull(), "unknown_id")
        .when(col("name") == col("catalog_name"), None)
        .when(coalesce("name", lit("")) == "", "no_name")
        .otherwise("other_name")
    )
    return (
        lookup_join(
            grouped.agg(row_count()), catalog_entries, ["dimension", "id"], "left"
        )
        .select(
            "dimension",
            "id",
            "name",
            problem.alias("problem"),
            "catalog_name",
            "row_count",
        )
        .filter(col("problem").isNotNull())
    )


def _id_and_name_columns(dimension: str, name_alias: str = "name") -> list[Column]:
    return [col(f"{dimension}_id").alias("id"), col(dimension).alias(name_alias)]


class BrandMaster:
    """Brand master table, seeded from the catalog and extended with brands found in sales.

    Catalog brands keep their name. Others are flagged ``is_new`` and take the name from their
    latest sale that has one, with ties broken by the smallest name. Merges are idempotent and
    order-independent.
    """

    # ``named_at`` is the timestamp of the sale that supplied a new brand's name.
    _SCHEMA = struct(
        brand_id=BIGINT, brand=STRING, is_new=BOOLEAN, last_sold_at=TIME, named_at=TIME
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/brand_master", self._SCHEMA)

    def start_from(self, catalog: DataFrame) -> None:
        """Seed the table from ``catalog``, unless a catalog has already been loaded."""
        entries = catalog.select("brand_id", "brand", lit(False).alias("is_new"))
        merge(self.table, entries, _merge_brands, "catalog")

    def merge_sales(self, sales: DataFrame) -> None:
        """Upsert brands from ``sales``, inserting unknown ones and advancing ``last_sold_at``."""
        name_variants = (
            sales.filter(col("brand_id").isNotNull())
            .groupBy("brand_id", nullif("brand", lit("")).alias("brand"))
            .agg(F.max("sold_at").alias("last_sold_at"))
            .withColumns({"is_new": lit(True), "named_at": col("last_sold_at")})
        )
        merge(self.table, name_variants, _merge_brands)

    def read(self) -> DataFrame:
        return self.table.read().drop("named_at")


def _merge_brands(stored: DataFrame, new: DataFrame) -> DataFrame:
    name_priority = F.struct(
        "is_new",
        col("named_at").isNull().alias("is_undated"),
        (start_of_day(EPOCH) - col("named_at")).alias("latest_first"),
        "brand",
        "named_at",
    )
    best_candidate = F.min(when(col("brand").isNotNull(), name_priority))
    return (
        stored.unionByName(new, allowMissingColumns=True)
        .groupBy("brand_id")
        .agg(
            best_candidate["brand"].alias("brand"),
            bool_and("is_new").alias("is_new"),
            F.max("last_sold_at").alias("last_sold_at"),
            best_candidate["named_at"].alias("named_at"),
        )
    )
