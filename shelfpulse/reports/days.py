"""Reports on daily sales.

Each report first reduces the sales to one row per key and day, so window partition size is bounded
by the number of days regardless of how many records a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    median,
    to_date,
    trunc,
    unix_date,
)

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import sum_or_zero


def daily_totals(sales: DataFrame, key: str) -> DataFrame:
    """Sum ``qty`` by ``key`` and ``sale_date``, treating null quantities as 0."""
    return (
        sales.filter(all_not_null(key, "sold_at"))
        .groupBy(key, to_date("sold_at").alias("sale_date"))
        .agg(sum_or_zero("qty").alias("qty"))
    )


def moving_averages(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily brand totals with trailing calendar-day averages; missing days count as 0."""
    brand_window = Window.partitionBy("brand_id").orderBy(unix_date("sale_date"))
    averages = {
        f"avg_{days}": F.sum("qty").over(brand_window.rangeBetween(1 - days, 0)) / days
        for days in window_sizes
    }
    return daily_totals(sales, "brand_id").withColumns(averages)


def find_sales_gaps(sales: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least ``min_days`` days between sale dates for each brand and line."""
    keys = ["brand_id", "line_id"]
    sale_dates = (
        sales.filter(all_not_null(*keys, "sold_at") & (col("qty") > 0))
        .select(*keys, to_date("sold_at").alias("day"))
        .distinct()
    )
    prev_sale_date = lag("day").over(Window.partitionBy(keys).orderBy("day"))
    return (
        sale_dates.withColumn("last_sold", prev_sale_date)
        .select(
            *keys,
            date_add("last_sold", 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", "last_sold") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") >= min_days)
    )


def find_outlier_days(
    sales: DataFrame, mad_threshold: float = 5, min_days: int = 7
) -> DataFrame:
    """Find days when a line's quantity is over ``mad_threshold`` MADs from its monthly median.

    ``spread`` is the median absolute deviation (MAD), which is robust to the outliers themselves.
    Months with fewer than ``min_days`` days of sales or a MAD of 0 are skipped.
    """
    month_window = Window.partitionBy("line_id", "month_start")
    abs_deviation = F.abs(col("qty") - col("median_qty"))
    return (
        daily_totals(sales.filter(all_not_null("qty")), "line_id")
        .withColumn("month_start", trunc("sale_date", "month"))
        .withColumns(
            {
                "median_qty": median("qty").over(month_window),
                "days": count("*").over(month_window),
            }
        )
        .withColumn("spread", median(abs_deviation).over(month_window))
        .filter((col("days") >= min_days) & (col("spread") > 0))
        .filter(abs_deviation > mad_threshold * col("spread"))
        .select("line_id", "sale_date", "qty", "median_qty", "spread")
    )
