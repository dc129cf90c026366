"""Demand models fitted for all brands or product lines at once using aggregates and windows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    median,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from shelfpulse.functions.dates import (
    add_months,
    in_time_range,
    start_of_day,
    months_since,
)
from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import sum_or_zero
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.reports.days import daily_totals

_MONTHS_PER_YEAR = 12
# Fraction of a month's days clipped at each tail for the winsorized sum, rounded up to whole days.
_TAIL_SHARE = 0.05
# Keeps sums of squared post counts exact; a long would overflow and a double would lose precision.
_WIDE_INTEGER = "decimal(38,0)"


def smooth_demand(
    sales: DataFrame, years: tuple[int, int], alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each brand's monthly quantity and forecast the next month.

    ``alpha`` smooths the level and ``beta`` the trend. Each series runs from the brand's first
    month with a record in the inclusive range ``years`` to the end of the last year. Missing months
    are treated as 0.
    """
    start = date(years[0], 1, 1)
    end = date(years[1] + 1, 1, 1)
    series = (
        sales.filter(all_not_null("brand_id") & in_time_range("sold_at", start, end))
        .groupBy("brand_id", months_since(end, "sold_at").alias("month"))
        .agg(sum_or_zero("qty").cast("double").alias("qty"))
        .groupBy("brand_id")
        .agg(
            F.min("month").alias("first"),
            map_from_entries(collect_list(struct("month", "qty"))).alias("by_month"),
        )
    )

    def update_state(state: Column, month: Column) -> Column:
        qty = coalesce(try_element_at("by_month", month), lit(0.0))
        level = alpha * qty + (1 - alpha) * (state["level"] + state["trend"])
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return struct(level.alias("level"), trend.alias("trend"))

    later_months = array_remove(sequence("first", lit(-1)), col("first"))
    initial_state = struct(
        col("by_month")[col("first")].alias("level"), lit(0.0).alias("trend")
    )
    return (
        series.withColumn("state", aggregate(later_months, initial_state, update_state))
        .select(
            "brand_id",
            (-col("first")).alias("month_count"),
            "state.level",
            "state.trend",
        )
        .withColumn("next_qty", col("level") + col("trend"))
    )


def seasonal_forecast(
    lines: DataFrame, sales: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Forecast each catalog line for ``horizon`` months (at most 12) from the month of ``start``.

    Each forecast is a weighted mean of the same calendar month in all prior years, scaled by the
    line's year-over-year growth. Lines with too little history fall back to their last month. Years
    are weighted by selling days, so an isolated record with a mistyped year has little effect, and
    are down-weighted the more they are scaled. Winsorized monthly sums and median growth suppress
    outliers from product codes entered as quantities. A line with no sales for a year is forecast
    at 0.

    Only sales before the first forecast month are used for fitting. The output has
    ``forecast_qty``, ``actual_qty`` and a naive ``baseline_qty`` repeating the last observed month.
    """
    if not 1 <= horizon <= _MONTHS_PER_YEAR:
        raise ValueError("the forecast covers one to twelve months")
    offset = col("offset")
    years_ago = -floor(col("offset") / _MONTHS_PER_YEAR)
    line_window = Window.partitionBy("line_id")
    month_window = Window.partitionBy("line_id", pmod(offset, lit(_MONTHS_PER_YEAR)))

    # Compare the same calendar month year over year to cancel out seasonality.
    prior_year_qty = lag("history", _MONTHS_PER_YEAR).over(
        line_window.orderBy("offset")
    )
    log_growth = zeroifnull(median("change").over(line_window))
    selling_days = F.sum("days").over(Window.partitionBy("line_id", years_ago))
    weight = when(
        col("history") >= 0, selling_days * exp(-F.abs("log_growth") * years_ago)
    )
    growth_adjusted_weight = selling_days * exp(
        (col("log_growth") - F.abs("log_growth")) * years_ago
    )
    seasonal_mean = try_divide(
        F.sum("weighted").over(month_window), F.sum("weight").over(month_window)
    )

    def get_last_observed(column: str) -> Column:
        return F.max(when(offset == -1, col(column))).over(line_window)

    return (
        _build_monthly_series(lines, sales, start, horizon)
        .withColumn("change", log("history") - log(prior_year_qty))
        .withColumn("log_growth", log_growth)
        .withColumns(
            {"weight": weight, "weighted": growth_adjusted_weight * col("history")}
        )
        .select(
            "line_id",
            F.month(F.add_months(lit(start), offset)).alias("month"),
            col("qty").alias("actual_qty"),
            when(
                get_last_observed("history") >= 0,
                coalesce(seasonal_mean, get_last_observed("history")),
            )
            .otherwise(0.0)
            .alias("forecast_qty"),
            get_last_observed("qty").alias("baseline_qty"),
            "offset",
        )
        .filter(offset >= 0)
        .drop("offset")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the baseline."""
    return forecast.agg(
        F.sum(F.abs(col("forecast_qty") - col("actual_qty"))).alias("model_error"),
        F.sum(F.abs(col("baseline_qty") - col("actual_qty"))).alias("baseline_error"),
    )


def _build_monthly_series(
    lines: DataFrame, sales: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Build each line's gap-filled monthly series since its first sale.

    Each month has its ``offset`` from ``start``, ``qty`` and selling ``days``. Months before
    ``start`` also have a winsorized ``history``, unless the line had no sales in the trailing year.
    """
    filtered_sales = sales.filter(
        col("sold_at") < start_of_day(add_months(start, horizon))
    )
    sorted_quantities = col("by_size")
    num_days = size("by_size")
    tail_size = least(ceil(num_days * _TAIL_SHARE), floor((num_days - 1) / 2)).cast(
        "int"
    )
    lower_bound = get(sorted_quantities, tail_size)
    upper_bound = get(sorted_quantities, num_days - 1 - tail_size)
    winsorized_sum = aggregate(
        sorted_quantities,
        lit(0.0),
        lambda acc, qty: acc + least(greatest(qty, lower_bound), upper_bound),
    )
    monthly_sales = (
        daily_totals(filtered_sales, "line_id")
        .join(lines, "line_id", "left_semi")
        .groupBy("line_id", months_since(start, "sale_date").alias("offset"))
        .agg(
            F.sum("qty").alias("qty"), sort_array(collect_list("qty")).alias("by_size")
        )
        .select(
            "line_id",
            "offset",
            "qty",
            num_days.alias("days"),
            winsorized_sum.alias("usual"),
        )
    )
    grouped_by_line = union_by_name(
        monthly_sales, lines.select("line_id", lit(-1).alias("offset"))
    ).groupBy("line_id")
    month_spine = grouped_by_line.agg(
        sequence(F.min("offset"), lit(horizon - 1)).alias("offsets")
    )
    trailing_year_window = (
        Window.partitionBy("line_id")
        .orderBy("offset")
        .rangeBetween(-_MONTHS_PER_YEAR, 0)
    )
    has_recent_sales = count("days").over(trailing_year_window) > 0
    history = when(has_recent_sales & (col("offset") < 0), greatest("usual", lit(0.0)))
    return (
        union_by_name(
            monthly_sales,
            month_spine.select("line_id", explode("offsets").alias("offset")),
        )
        .groupBy("line_id", "offset")
        .agg(
            sum_or_zero("qty").alias("qty"),
            F.sum("days").alias("days"),
            F.sum("usual").alias("usual"),
        )
        .withColumn("history", history)
    )


def fit_buzz_regression(daily_metrics: DataFrame) -> DataFrame:
    """Fit a per-line OLS regression of daily quantity on time and the previous day's post count.

    ``daily_metrics`` must have ``post_count`` and ``qty`` for every ``line_id`` and ``day`` from 0.
    With two regressors, the normal equations are solved in closed form. The coefficients are null
    if the system is singular, which is checked with exact integer arithmetic and no tolerance.
    """
    lagged_post_count = lag("post_count").over(
        Window.partitionBy("line_id").orderBy("day")
    )
    observations = daily_metrics.select(
        "line_id", (col("day") - 1).alias("t"), lagged_post_count.alias("x"), "qty"
    )

    def comoment(left: str, right: str) -> Column:
        a = col(left).cast(_WIDE_INTEGER)
        b = col(right).cast(_WIDE_INTEGER)
        return count("*") * F.sum(a * b) - F.sum(a) * F.sum(b)

    determinant = comoment("t", "t") * comoment("x", "x") - comoment(
        "t", "x"
    ) * comoment("t", "x")
    pairs = [("t", "t"), ("x", "x"), ("t", "x"), ("t", "qty"), ("x", "qty")]
    tt, xx, tx, ty, xy = (comoment(*pair).cast("double") for pair in pairs)
    day_coef = try_divide(ty * xx - xy * tx, determinant.cast("double"))
    post_coef = try_divide(xy * tt - ty * tx, determinant.cast("double"))
    return (
        observations.filter(all_not_null("x"))
        .groupBy("line_id")
        .agg(
            F.sum("x").alias("post_count"),
            (avg("qty") - day_coef * avg("t") - post_coef * avg("x")).alias(
                "intercept"
            ),
            day_coef.alias("per_day"),
            post_coef.alias("per_post"),
        )
    )
