"""Distribution of quantity sold across brands, lines and sale sizes.

The cardinality of brands and quantities grows with the data, so none of these reports puts all of
them into a single window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    percentile_approx,
    when,
    year,
)

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import row_count, total_qty
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.sinks.scratch import materialize

# Cumulative percentage cutoff for each class; the remainder is class 'C'.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def brand_shares(sales: DataFrame) -> DataFrame:
    """Compute each brand's share and rank per line and year, among brands with a positive total.

    Ranks are computed over the distinct totals and joined back. Positive integers that sum to n
    have at most sqrt(2n) distinct values, which bounds the window partition size.
    """
    totals = materialize(
        sales.filter(all_not_null("line", "brand", "sold_at"))
        .groupBy("line", year("sold_at").alias("year"), "brand")
        .agg(total_qty())
        .filter(col("qty") > 0)
    )
    rank_keys = ["line", "year", "qty"]
    rank_window = Window.partitionBy("line", "year").orderBy(desc("qty"))
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    higher_ranked_count = F.sum("count").over(rank_window) - col("count")
    rank_lookup = (
        totals.groupBy(rank_keys)
        .count()
        .select(
            *rank_keys,
            (col("qty") / F.sum(col("qty") * col("count")).over(year_window)).alias(
                "share"
            ),
            (higher_ranked_count + 1).cast("int").alias("rank"),
        )
    )
    ranked = lookup_join(totals, materialize(rank_lookup), rank_keys)
    return ranked.select("line", "year", "brand", "qty", "share", "rank")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Classify brand and line pairs with a positive total by the share of all higher-ranked pairs."""
    totals = (
        sales.filter(all_not_null("brand", "line"))
        .groupBy("brand", "line")
        .agg(total_qty())
        .filter(col("qty") > 0)
    )
    ordered = sort_within_groups(totals, [], [desc("qty"), "brand", "line"])
    grand_total = ordered.rows().agg(total_qty()).first().qty or 0
    preceding_qty = col("running_qty") - col("qty")
    # Use integer arithmetic so that a pair exactly on a threshold is not misclassified by rounding.
    class_exprs = [
        when(preceding_qty <= (grand_total * percent - 1) // 100, name)
        for name, percent in _ABC_THRESHOLDS.items()
    ]
    ranked = ordered.with_running_sums(rank=lit(1), running_qty=col("qty")).rows()
    return ranked.withColumn("abc_class", coalesce(*class_exprs, lit("C")))


def sale_size_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of quantity per sale for each line and year, as ``p50`` and so on.

    Each estimate is an observed quantity, with a rank error of at most 0.1% of the group size.
    """
    estimates = percentile_approx("qty", [p / 100 for p in percentiles], 1000)
    percentile_columns = {
        f"p{p}": col("estimates")[i] for i, p in enumerate(percentiles)
    }
    return (
        sales.filter(all_not_null("qty"))
        .groupBy("line_id", year("sold_at").alias("year"))
        .agg(row_count(), estimates.alias("estimates"))
        .withColumns(percentile_columns)
        .drop("estimates")
    )
