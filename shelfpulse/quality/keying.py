"""Detection of likely data entry errors, such as a product code entered as a quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.percentiles import exact_percentiles
from shelfpulse.sinks.scratch import materialize

# Minimum ratio to the median absolute quantity for each severity, named for its likely cause.
_SEVERITIES = {"product_code": 100_000, "doubtful": 1000}


def find_quantity_outliers(sales: DataFrame, median_multiplier: int = 10) -> DataFrame:
    """Find sales and returns above ``median_multiplier`` times their line's median size.

    Entries are grouped by brand, line and ``size`` (absolute quantity), since an error is reversed
    by a return of the same size. ``open_qty`` is the net quantity left in the totals. Even when it
    is 0, both monthly totals are wrong if the first and last entries fall in different months.
    ``severity`` is 'product_code', 'doubtful' or, for the smallest outliers, 'bulk_order'.
    """
    ratio = col("size") / col("usual_size")
    severities = [
        when(ratio >= threshold, name) for name, threshold in _SEVERITIES.items()
    ]
    nonzero_sales = sales.filter("line_id IS NOT NULL AND qty <> 0").withColumn(
        "size", F.abs("qty")
    )
    medians = exact_percentiles(nonzero_sales, ["line_id"], "size", [50])
    baselines = materialize(medians.select("line_id", col("p50").alias("usual_size")))
    return (
        lookup_join(nonzero_sales, baselines, ["line_id"])
        .filter(col("size") > median_multiplier * col("usual_size"))
        .groupBy("brand_id", "line_id", "size", "usual_size")
        .agg(
            count_if(col("qty") > 0).alias("entered"),
            count_if(col("qty") < 0).alias("taken_back"),
            F.sum("qty").alias("open_qty"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
        .withColumn("severity", coalesce(*severities, lit("bulk_order")))
    )
