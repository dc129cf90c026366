"""Data profiling of the raw sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last_day, to_date, when

from shelfpulse.functions.dates import PERIOD_KEYS, days_between, with_period
from shelfpulse.functions.numbers import row_count, sum_or_zero
from shelfpulse.operators.stacking import union_with_label
from shelfpulse.schemas import SALE


def profile_columns(records: DataFrame) -> DataFrame:
    """Return row, null, distinct and suspect value counts for each business column.

    Suspect values are non-positive ids and quantities, names that are empty or have leading or
    trailing spaces, and sale timestamps later than the load timestamp.

    Each column is scanned and aggregated separately. With Parquet no data is read twice, whereas
    six distinct counts in one aggregation would expand every row into seven.
    """
    return union_with_label(
        "column_name",
        {name: _compute_column_stats(records, name) for name in SALE.names},
    )


def summarize_late_arrivals(records: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarize, by sale month, records loaded over ``grace_days`` days late or after month end."""
    delay_days = days_between("sold_at", "loaded_at")
    is_late = delay_days > grace_days
    is_after_month_end = to_date("loaded_at") > last_day(to_date("sold_at"))
    return (
        with_period(records.filter(col("sold_at").isNotNull()))
        .groupBy(*PERIOD_KEYS)
        .agg(
            row_count(),
            count_if(is_late).alias("late_rows"),
            sum_or_zero(when(is_late, col("qty"))).alias("late_qty"),
            count_if(is_after_month_end).alias("after_month_rows"),
            F.max(delay_days).alias("max_delay"),
        )
    )


def _compute_column_stats(records: DataFrame, name: str) -> DataFrame:
    value_counts = records.groupBy(name).agg(
        row_count(), count_if(_is_suspect(name)).alias("suspect")
    )
    return value_counts.agg(
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero(when(col(name).isNull(), col("row_count"))).alias("null_count"),
        count(name).alias("distinct_count"),
        sum_or_zero("suspect").alias("suspect_count"),
    )


def _is_suspect(name: str) -> Column:
    value = col(name)
    if name == "sold_at":
        return value > col("loaded_at")
    if name in ("brand", "line"):
        return (value == "") | value.startswith(" ") | value.endswith(" ")
    return value <= 0
