"""Rollups by normalized name, ignoring case, accents and trailing spaces."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.functions.text import folded
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.rollups.best_sellers import best_lines
from shelfpulse.rollups.loads import target_table
from shelfpulse.rollups.targets import BY_BRAND_MONTH, BY_LINE_MONTH
from shelfpulse.sinks.concurrency import run_concurrently
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import resolve_batch_name

_ROLLUPS = {"brand": BY_BRAND_MONTH, "line": BY_LINE_MONTH}


def normalized_monthly_totals(sales: DataFrame, *columns: str) -> dict[str, DataFrame]:
    """Sum quantity by normalized name, year and month for each of ``columns``, in a single scan.

    Each name uses its most frequent spelling across all months, with ties broken lexicographically.
    Sales are pre-aggregated by exact name, so normalization cost does not grow with the row count.
    """
    name_structs = [
        struct(lit(col).alias("column"), F.col(col).alias("name")) for col in columns
    ]
    spellings = materialize(
        with_period(sales)
        .select(inline(array(*name_structs)), *PERIOD_KEYS, "qty")
        .groupBy("column", "name", *PERIOD_KEYS)
        .agg(row_count(), total_qty())
        # Use a struct as the join key so that null names match each other.
        .withColumn("group", struct("column", folded("name").alias("key")))
    )
    totals = spellings.groupBy("column", "group", *PERIOD_KEYS).agg(total_qty())
    named_totals = lookup_join(
        totals, materialize(_most_frequent_names(spellings)), ["group"]
    )
    return {
        col: named_totals.filter(F.col("column") == col).selectExpr(
            f"name {col}", *PERIOD_KEYS, "qty"
        )
        for col in columns
    }


def with_canonical_names(grain_df: DataFrame) -> DataFrame:
    """Replace each brand and line name with its most frequent spelling, weighted by ``row_count``.

    Any rollup of the result then groups all spellings of a name together.
    """
    result_df = grain_df
    for col in _ROLLUPS:
        counts = grain_df.groupBy(F.col(col).alias("name")).agg(
            expr("sum(row_count) row_count")
        )
        spellings = materialize(counts.withColumn("group", folded("name")))
        canonical_names = _most_frequent_names(spellings).withColumnRenamed(
            "name", "usual"
        )
        variants = spellings.join(canonical_names, "group").filter("name != usual")
        name_mapping = materialize(variants.select(F.col("name").alias(col), "usual"))
        joined_df = lookup_join(result_df, name_mapping, [col], "left")
        result_df = joined_df.withColumn(col, coalesce("usual", col)).select(
            grain_df.columns
        )
    return result_df


def load_normalized_rollups(
    sales: DataFrame, folder: str, run_date: date | None = None
) -> DataFrame:
    """Append both normalized rollups to their targets and read back this run's rows.

    ``is_top_line`` flags each month's best-selling line. If ``run_date`` is given, the load is
    idempotent for that date.
    """
    spark = sales.sparkSession
    batch = f"folded-{resolve_batch_name(run_date and run_date.isoformat())}"
    totals = normalized_monthly_totals(sales, *_ROLLUPS)
    targets = {
        col: target_table(spark, folder, rollup) for col, rollup in _ROLLUPS.items()
    }
    run_concurrently(
        spark, *[partial(targets[col].append, totals[col], batch) for col in targets]
    )

    brands, lines = (target.read_batches(batch) for target in targets.values())
    top_lines = best_lines(lines, 1).select("line", *PERIOD_KEYS, "rank")
    ranked_lines = lines.join(top_lines, ["line", *PERIOD_KEYS], "left")
    combined_df = union_with_label(
        "target", {BY_BRAND_MONTH.name: brands, BY_LINE_MONTH.name: ranked_lines}
    )
    name = coalesce("brand", "line")
    is_top_line = F.col("rank").isNotNull()
    return combined_df.select(
        "target",
        name.alias("name"),
        *PERIOD_KEYS,
        "qty",
        is_top_line.alias("is_top_line"),
    )


def _most_frequent_names(spellings: DataFrame) -> DataFrame:
    """Return the most frequent ``name`` in each ``group``, with ties broken lexicographically."""
    counts = spellings.groupBy("group", "name").agg(F.sum("row_count").alias("records"))
    most_frequent = min_by("name", struct(-zeroifnull("records"), "name"))
    return counts.groupBy("group").agg(most_frequent.alias("name"))
