"""Entry points for streaming jobs over feeds (directories of incoming Parquet files).

Each job processes the files added since its last run, at most ``files_per_batch`` per micro-batch,
writes to ``output``, and returns the current contents of its result table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.rollups.best_sellers import (
    DEFAULT_PERIOD,
    best_line_of_sales,
    get_line_name,
)
from shelfpulse.schemas import POST_DETAILS, POSTS, SALE_RECORDS
from shelfpulse.social.posts import RETAILER
from shelfpulse.social.search import SearchConfig
from shelfpulse.sources.dataset import read_sales, read_table
from shelfpulse.streaming.enrichment import PostEnrichment
from shelfpulse.streaming.feeds import read_feed
from shelfpulse.streaming.hashtags import TagBursts, WeeklyTrends
from shelfpulse.streaming.mentions import HourlyMentions, LinePostCollector
from shelfpulse.streaming.sales import DailyLineTotals, LiveRollups, SalesIngestion


def follow_sales(
    spark: SparkSession, feed: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest new records into the sales table exactly once and return a summary of each load."""
    job = SalesIngestion(spark, output)
    job.run(read_feed(spark, feed, SALE_RECORDS, files_per_batch))
    return job.loads()


def follow_rollups(
    spark: SparkSession, feed: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the four sales rollups, applying late records to past months."""
    job = LiveRollups(spark, output)
    job.run(read_feed(spark, feed, SALE_RECORDS, files_per_batch))
    return job.read()


def follow_daily_totals(
    spark: SparkSession,
    feed: str,
    output: str,
    files_per_batch: int | None = None,
    grace_days: int = 7,
) -> DataFrame:
    """Aggregate daily sales per product line, quarantining records past the grace period."""
    job = DailyLineTotals(spark, output, grace_days)
    job.run(read_feed(spark, feed, SALE_RECORDS, files_per_batch))
    return job.read()


def follow_best_line(
    spark: SparkSession,
    feed: str,
    output: str,
    data_dir: str,
    files_per_batch: int | None = None,
    period: tuple[int, int] = DEFAULT_PERIOD,
    language: str = SearchConfig.language,
    retailer: str = RETAILER,
) -> DataFrame:
    """Deduplicate and store incoming posts about a month's best-selling product line."""
    line = get_line_name(best_line_of_sales(read_sales(spark, data_dir), period))
    job = LinePostCollector(spark, output, line, SearchConfig(language, retailer))
    job.run(read_feed(spark, feed, POSTS, files_per_batch))
    return job.read()


def follow_mentions(
    spark: SparkSession,
    feed: str,
    output: str,
    data_dir: str,
    files_per_batch: int | None = None,
    retailer: str = RETAILER,
) -> DataFrame:
    """Count the posts about each product line per hour as they arrive."""
    job = HourlyMentions(
        spark, output, read_table(spark, data_dir, "line_catalog"), retailer
    )
    job.run(read_feed(spark, feed, POSTS, files_per_batch))
    return job.read()


def follow_long_texts(
    spark: SparkSession,
    feed: str,
    detail_feed: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join incoming posts with full texts fetched within one hour of collection."""
    job = PostEnrichment(spark, output)
    posts = read_feed(spark, feed, POSTS, files_per_batch)
    job.run(posts, read_feed(spark, detail_feed, POST_DETAILS, files_per_batch))
    return job.read()


def follow_trends(
    spark: SparkSession,
    feed: str,
    output: str,
    files_per_batch: int | None = None,
    count: int = 5,
) -> DataFrame:
    """Update the top hashtags for each seven-day sliding window as posts arrive."""
    job = WeeklyTrends(spark, output, count)
    job.run(read_feed(spark, feed, POSTS, files_per_batch))
    return job.read()


def follow_bursts(
    spark: SparkSession,
    feed: str,
    output: str,
    files_per_batch: int | None = None,
    least_posts: int = 3,
) -> DataFrame:
    """Detect campaigns as bursts of one hashtag that end after three days of inactivity."""
    job = TagBursts(spark, output)
    job.run(read_feed(spark, feed, POSTS, files_per_batch))
    return job.read(least_posts)
