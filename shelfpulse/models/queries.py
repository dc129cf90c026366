"""Modeling jobs that run on a directory of input tables.

Jobs that write tables save them to ``output``, or to scratch space if it is not set.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import demand, seasons, sentiment, topics
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.sinks.tables import save_snapshot
from shelfpulse.social import buzz
from shelfpulse.social.posts import RETAILER
from shelfpulse.sources.dataset import read_sales, read_tables

_log = logging.getLogger(__name__)


def brand_demand_smoothing(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2017, 2019)
) -> DataFrame:
    """Estimate each brand's smoothed monthly level and trend, and forecast the next month."""
    return demand.smooth_demand(read_sales(spark, data_dir), years)


def line_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = date(2019, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast monthly demand per product line, and save the model and baseline errors."""
    output_dir = resolve_output_folder(spark, output)
    tables = read_tables(spark, data_dir, "line_catalog", "sale_records")
    forecast = demand.seasonal_forecast(*tables, start, months)
    snapshot = save_snapshot(forecast, f"{output_dir}/line_forecast")
    _save_and_log_metrics(
        demand.forecast_errors(snapshot), f"{output_dir}/line_forecast_errors"
    )
    return snapshot.drop("baseline_qty")


def buzz_demand_model(
    spark: SparkSession,
    data_dir: str,
    span: tuple[date, date] = buzz.DEFAULT_DATE_RANGE,
    retailer: str = RETAILER,
) -> DataFrame:
    """Estimate each product line's increase in next-day units sold per additional post about it."""
    daily_metrics = buzz.daily_buzz(
        *read_tables(spark, data_dir, *buzz.INPUT_TABLE_NAMES), span, retailer
    )
    return demand.fit_buzz_regression(daily_metrics)


def season_clusters(spark: SparkSession, data_dir: str, types: int = 4) -> DataFrame:
    """Cluster (brand, line) pairs by their sales distribution across calendar months."""
    return seasons.cluster_by_seasonality(read_sales(spark, data_dir), types)


def post_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2019, 7, 1),
) -> DataFrame:
    """Classify each post as negative, neutral or positive, and save the held-out accuracy."""
    output_dir = resolve_output_folder(spark, output)
    tables = read_tables(spark, data_dir, "posts", "post_ratings")
    predictions = sentiment.label_posts(*tables, held_out_from).drop(
        "created_at", "short_text"
    )
    snapshot = save_snapshot(predictions, f"{output_dir}/post_sentiment")
    _save_and_log_metrics(
        sentiment.held_out_accuracy(snapshot), f"{output_dir}/post_sentiment_accuracy"
    )
    return snapshot.select("post_id", "usage", "predicted")


def post_topics(
    spark: SparkSession, data_dir: str, count: int = 8, retailer: str = RETAILER
) -> DataFrame:
    """Extract topics from the full text of posts and return their distribution per product line."""
    tables = read_tables(spark, data_dir, "line_catalog", "posts", "post_details")
    return topics.topics_by_line(*tables, count, retailer)


def _save_and_log_metrics(metrics: DataFrame, path: str) -> None:
    _log.info("%s: %s", path, save_snapshot(metrics, path).first().asDict())
