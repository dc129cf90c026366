"""Compare each product line's post volume with its sales.

Posts and sales are each aggregated to one row per line and day or month before any join.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    to_date,
    try_divide,
    when,
    year,
)

from shelfpulse.functions.dates import (
    PERIOD_KEYS,
    days_since,
    in_time_range,
    with_period,
)
from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import growth_rate, safe_ratio, sum_or_zero, total_qty
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.reports.days import daily_totals
from shelfpulse.social.posts import RETAILER, mentions

# Input tables for these functions, in argument order.
INPUT_TABLE_NAMES = ("line_catalog", "posts", "sale_records")
# Default date range (inclusive) for comparing post volume with sales.
DEFAULT_DATE_RANGE = (date(2017, 1, 1), date(2019, 12, 31))

_DAYS_PER_WEEK = 7


def monthly_buzz(
    lines: DataFrame, posts: DataFrame, sales: DataFrame, retailer: str = RETAILER
) -> DataFrame:
    """Aggregate posts, authors and quantity for each catalog line and month with posts or sales."""
    keys = ["line_id", *PERIOD_KEYS]
    line_mentions = mentions(posts, lines, "created_at", "author_id", retailer=retailer)
    post_counts = (
        with_period(line_mentions, "created_at")
        .groupBy(keys)
        .agg(
            count("*").alias("post_count"),
            count_distinct("author_id").alias("author_count"),
        )
    )
    monthly_sales = (
        with_period(sales.filter(all_not_null("sold_at")))
        .groupBy(keys)
        .agg(total_qty())
    )
    return (
        post_counts.join(
            monthly_sales.join(lines, "line_id", "left_semi"), keys, "full"
        )
        .fillna(0, ["post_count", "author_count", "qty"])
        .withColumn("posts_per_1000", safe_ratio(1000 * col("post_count"), col("qty")))
    )


def daily_buzz(
    lines: DataFrame,
    posts: DataFrame,
    sales: DataFrame,
    date_range: tuple[date, date] = DEFAULT_DATE_RANGE,
    retailer: str = RETAILER,
) -> DataFrame:
    """Return ``post_count`` and ``qty`` for every catalog line and zero-based ``day`` in range."""
    start, end = date_range
    end_exclusive = end + timedelta(days=1)
    posts_in_range = posts.filter(in_time_range("created_at", start, end_exclusive))
    line_mentions = mentions(
        posts_in_range,
        lines,
        days_since(start, "created_at").alias("day"),
        retailer=retailer,
    )
    sales_in_range = sales.filter(
        in_time_range("sold_at", start, end_exclusive)
    ).select("line_id", days_since(start, "sold_at").alias("day"), "qty")
    day_offsets = explode(sequence(lit(0), lit((end - start).days))).alias("day")
    date_spine = lines.select("line_id", day_offsets, lit(True).alias("in_catalog"))
    return (
        union_by_name(date_spine, line_mentions, sales_in_range)
        .groupBy("line_id", "day")
        .agg(
            count("post_id").alias("post_count"),
            sum_or_zero("qty").alias("qty"),
            bool_or("in_catalog").alias("in_catalog"),
        )
        .filter("in_catalog")
        .drop("in_catalog")
    )


def lagged_correlation(daily_df: DataFrame, max_lag: int = _DAYS_PER_WEEK) -> DataFrame:
    """Compute the Pearson correlation of daily posts with quantity sold 0 or more days later.

    ``daily_df`` is the output of ``daily_buzz``. The result is null if either series is constant.
    """
    window = Window.partitionBy("line_id").orderBy("day")
    lead_quantities = array(
        *[lead("qty", lag).over(window) for lag in range(max_lag + 1)]
    )
    paired_posts = when(col("qty").isNotNull(), col("post_count"))
    has_variance = (F.min(paired_posts) < F.max(paired_posts)) & (
        F.min("qty") < F.max("qty")
    )
    std_product = stddev_pop(paired_posts) * stddev_pop("qty")
    correlation = when(
        has_variance, try_divide(covar_pop("post_count", "qty"), std_product)
    )
    return (
        daily_df.withColumn("later", lead_quantities)
        .select("line_id", "post_count", posexplode("later").alias("lag_days", "qty"))
        .groupBy("line_id", "lag_days")
        .agg(
            count("qty").cast("int").alias("day_count"),
            correlation.alias("correlation"),
        )
    )


def peak_uplift(
    lines: DataFrame, posts: DataFrame, sales: DataFrame, retailer: str = RETAILER
) -> DataFrame:
    """Compute sales uplift around each line's most-mentioned day of each year.

    The week starting on the peak day is compared with the preceding week.
    """
    post_counts = (
        mentions(
            posts, lines, to_date("created_at").alias("peak_date"), retailer=retailer
        )
        .groupBy("line_id", year("peak_date").alias("year"), "peak_date")
        .agg(count("*").alias("post_count"))
    )
    peaks = top_n_per_group(
        post_counts, ["line_id", "year"], [desc("post_count"), "peak_date"], 1
    )
    window_dates = sequence(
        date_sub("peak_date", _DAYS_PER_WEEK), date_add("peak_date", _DAYS_PER_WEEK - 1)
    )
    is_before_peak = col("sale_date") < col("peak_date")
    return (
        peaks.withColumn("sale_date", explode(window_dates))
        .join(daily_totals(sales, "line_id"), ["line_id", "sale_date"], "left")
        .groupBy(post_counts.columns)
        .agg(
            sum_or_zero(when(is_before_peak, col("qty"))).alias("qty_before"),
            sum_or_zero(when(~is_before_peak, col("qty"))).alias("qty_after"),
        )
        .withColumn("uplift", growth_rate(col("qty_after"), col("qty_before")))
    )
