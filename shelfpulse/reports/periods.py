"""Monthly, quarterly and yearly quantities, with period-over-period comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, grouping, quarter, when, year

from shelfpulse.functions.dates import month_index, with_period
from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import growth_rate, row_count, sum_or_zero, total_qty
from shelfpulse.rollups.targets import BY_LINE_MONTH

_MONTHS = range(1, 13)


def subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate by line, year and quarter, with subtotals and a grand total labeled by ``level``."""
    quarterly_totals = sales.groupBy(
        "line", year("sold_at").alias("year"), quarter("sold_at").alias("quarter")
    ).agg(row_count(), total_qty())
    level = (
        when(grouping("quarter") == 0, "quarter")
        .when(grouping("year") == 0, "year")
        .when(grouping("line") == 0, "line")
        .otherwise("total")
    )
    return (
        quarterly_totals.rollup("line", "year", "quarter")
        .agg(level.alias("level"), F.sum("row_count").alias("row_count"), total_qty())
        .select("level", "line", "year", "quarter", "row_count", "qty")
    )


def month_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth for each line.

    The windows use range frames over calendar months, so a comparison month without sales yields
    null instead of falling back to an earlier month.
    """
    line_window = Window.partitionBy("line").orderBy(month_index())
    totals = BY_LINE_MONTH.of_sales(sales.filter(all_not_null("line", "sold_at")))
    return totals.withColumns(
        {
            "prev_month_qty": F.max("qty").over(line_window.rangeBetween(-1, -1)),
            "prev_year_qty": F.max("qty").over(line_window.rangeBetween(-12, -12)),
        }
    ).withColumns(
        {
            "month_growth": growth_rate(col("qty"), col("prev_month_qty")),
            "year_growth": growth_rate(col("qty"), col("prev_year_qty")),
        }
    )


def year_to_date(sales: DataFrame) -> DataFrame:
    """Compute each brand's year-to-date total and the total for the same period a year earlier.

    Each monthly row is duplicated into the following year, so one window yields both totals, even
    when the same month of the prior year had no sales.
    """
    monthly_totals = (
        with_period(sales.filter(all_not_null("brand", "sold_at")))
        .groupBy("brand", "year", "month")
        .agg(sum_or_zero("qty").alias("qty"))
        .withColumn("shown_in", explode(array("year", col("year") + 1)))
    )
    is_report_year = col("shown_in") == col("year")
    ytd_window = Window.partitionBy("brand", "shown_in").orderBy("month")
    return (
        monthly_totals.withColumns(
            {
                "ytd_qty": F.sum(when(is_report_year, col("qty"))).over(ytd_window),
                "prev_ytd_qty": F.sum(when(~is_report_year, col("qty"))).over(
                    ytd_window
                ),
            }
        )
        .filter(is_report_year)
        .drop("shown_in")
    )


def pivot_by_month(sales: DataFrame) -> DataFrame:
    """Pivot to one row per line and year and one column per month; months with no total are null."""
    totals = BY_LINE_MONTH.of_sales(sales.filter(all_not_null("sold_at")))
    month_columns = [
        F.sum(when(col("month") == month, col("qty"))).alias(f"m{month:02d}")
        for month in _MONTHS
    ]
    return totals.groupBy("line", "year").agg(
        *month_columns, F.sum("qty").alias("total_qty")
    )
