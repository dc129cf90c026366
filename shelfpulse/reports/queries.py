"""Sales reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.reports import days, periods, shares
from shelfpulse.sources.dataset import read_sales


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by line, year and quarter, with subtotals and a grand total."""
    return periods.subtotals(read_sales(spark, data_dir))


def line_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's monthly quantity with month-over-month and year-over-year growth."""
    return periods.month_growth(read_sales(spark, data_dir))


def brand_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's year-to-date and prior year-to-date quantities."""
    return periods.year_to_date(read_sales(spark, data_dir))


def line_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the line and month roll-up to one column per month."""
    return periods.pivot_by_month(read_sales(spark, data_dir))


def brand_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's daily quantity with moving averages over 7 and 28 calendar days."""
    return days.moving_averages(read_sales(spark, data_dir))


def sales_gaps(spark: SparkSession, data_dir: str, least_days: int = 14) -> DataFrame:
    """Find long sales gaps per brand and line, which may indicate stockouts or missing files."""
    return days.find_sales_gaps(read_sales(spark, data_dir), least_days)


def unusual_sales_days(
    spark: SparkSession, data_dir: str, spreads: float = 5.0
) -> DataFrame:
    """Find days on which a line's quantity is an outlier relative to its monthly median."""
    return days.find_outlier_days(read_sales(spark, data_dir), spreads)


def brand_share_of_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share and rank per product line and year."""
    return shares.brand_shares(read_sales(spark, data_dir))


def brand_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify brand and line pairs as A, B or C by cumulative share of the total quantity."""
    return shares.abc_classes(read_sales(spark, data_dir))


def approx_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of quantity per sale for each line and year."""
    return shares.sale_size_percentiles(read_sales(spark, data_dir))
