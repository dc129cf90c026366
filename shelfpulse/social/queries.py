"""Social media queries and jobs that read from a folder of input tables.

Jobs that persist tables write to ``output``, or to scratch space if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.rollups.best_sellers import (
    DEFAULT_PERIOD,
    best_line_of_sales,
    get_line_name,
)
from shelfpulse.rollups.queries import top_line
from shelfpulse.rollups.targets import BY_LINE_MONTH
from shelfpulse.sinks.scratch import resolve_output_folder
from shelfpulse.sinks.tables import save_snapshot
from shelfpulse.social import audience, buzz, coverage, hashtags, profiles, replies
from shelfpulse.social.posts import RETAILER, enrich_posts, flatten
from shelfpulse.social.search import (
    SearchConfig,
    line_posts_table,
    search_line_posts,
    search_all_line_posts,
    search_monthly_best_line_posts,
    rank_hits,
)
from shelfpulse.sources.dataset import read_sales, read_table, read_tables


def post_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per collected post."""
    return flatten(read_table(spark, data_dir, "posts"))


def post_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per collected post, with its full text."""
    return enrich_posts(*read_tables(spark, data_dir, "posts", "post_details"))


def post_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "promoção",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the latest posts in the configured language that contain ``keyword``."""
    posts = read_table(spark, data_dir, "posts")
    return rank_hits(posts, search.matches(lit(keyword)), search.cap)


def line_search(
    spark: SparkSession,
    data_dir: str,
    period: tuple[int, int] = DEFAULT_PERIOD,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the latest posts about a month's best-selling line, ranked and with short text."""
    line = (
        best_line_of_sales(read_sales(spark, data_dir), period).select("line").scalar()
    )
    return rank_hits(
        read_table(spark, data_dir, "posts"), search.is_about(line), search.cap
    )


def line_posts(
    spark: SparkSession,
    data_dir: str,
    period: tuple[int, int] = DEFAULT_PERIOD,
    search: SearchConfig = SearchConfig(),
    fold_names: bool = False,
) -> DataFrame:
    """Return the latest posts about a month's best-selling line, flattened and with full text."""
    line = get_line_name(top_line(spark, data_dir, period, fold_names))
    return search_line_posts(
        line, *read_tables(spark, data_dir, "posts", "post_details"), search
    )


def top_line_posts_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
    period: tuple[int, int] = DEFAULT_PERIOD,
    search: SearchConfig = SearchConfig(),
    fold_names: bool = False,
) -> DataFrame:
    """Append the latest posts about a month's best-selling line to their table and read it back."""
    table = line_posts_table(spark, resolve_output_folder(spark, output))
    posts = line_posts(spark, data_dir, period, search, fold_names)
    table.append(posts, run_date and run_date.isoformat())
    return table.read()


def all_line_search(
    spark: SparkSession, data_dir: str, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the latest posts about each product line, with their full text."""
    tables = read_tables(spark, data_dir, "line_catalog", "posts", "post_details")
    return search_all_line_posts(*tables, search)


def monthly_top_line_posts(
    spark: SparkSession, data_dir: str, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each month's best-selling line with that month's latest posts about it."""
    sales, posts, details = read_tables(
        spark, data_dir, "sale_records", "posts", "post_details"
    )
    return search_monthly_best_line_posts(
        BY_LINE_MONTH.of_sales(sales), posts, details, search
    )


def line_near_misses(
    spark: SparkSession, data_dir: str, retailer: str = RETAILER
) -> DataFrame:
    """Count posts per line that the exact search misses only because of accents or spaces."""
    return coverage.count_near_misses(
        *read_tables(spark, data_dir, "posts", "line_catalog"), retailer
    )


def long_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing full texts and maximum fetch latency per collection date."""
    return coverage.daily_full_text_coverage(
        *read_tables(spark, data_dir, "posts", "post_details")
    )


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag listed in a post."""
    return hashtags.explode_hashtags(read_table(spark, data_dir, "posts"))


def post_text_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags from full texts and flag whether the truncated post still lists them."""
    return hashtags.extract_full_text_tags(
        *read_tables(spark, data_dir, "posts", "post_details")
    )


def line_top_hashtags(
    spark: SparkSession, data_dir: str, count: int = 10, retailer: str = RETAILER
) -> DataFrame:
    """Return the most frequent hashtags in posts about each product line."""
    tables = read_tables(spark, data_dir, "posts", "line_catalog")
    return hashtags.top_tags_per_line(*tables, count, retailer)


def approx_frequent_hashtags(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find frequent hashtags with a sketch, without counting every rare one."""
    return hashtags.frequent_tags(read_table(spark, data_dir, "posts"), share, error)


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-occurring hashtags so a campaign can be reported as a whole."""
    return hashtags.group_cooccurring_tags(read_table(spark, data_dir, "posts"))


def line_audience(
    spark: SparkSession, data_dir: str, retailer: str = RETAILER
) -> DataFrame:
    """Break down each line's audience by location, verified status and source app."""
    tables = read_tables(spark, data_dir, "posts", "line_catalog")
    return audience.audience_facets(*tables, retailer)


def approx_line_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retailer: str = RETAILER,
) -> DataFrame:
    """Estimate distinct authors per line, by year and overall, from stored monthly sketches."""
    reach = audience.LineReach(spark, resolve_output_folder(spark, output))
    reach.add(*read_tables(spark, data_dir, "posts", "line_catalog"), retailer)
    return reach.by_year()


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, retailer: str = RETAILER
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of lines."""
    tables = read_tables(spark, data_dir, "posts", "line_catalog")
    return audience.audience_overlap(*tables, retailer)


def line_buzz_and_sales(
    spark: SparkSession, data_dir: str, retailer: str = RETAILER
) -> DataFrame:
    """Return each line's monthly post volume and quantity sold."""
    return buzz.monthly_buzz(
        *read_tables(spark, data_dir, *buzz.INPUT_TABLE_NAMES), retailer
    )


def buzz_sales_correlation(
    spark: SparkSession,
    data_dir: str,
    span: tuple[date, date] = buzz.DEFAULT_DATE_RANGE,
    retailer: str = RETAILER,
) -> DataFrame:
    """Measure whether a line's daily post volume leads its daily sales, and by how many days."""
    daily_df = buzz.daily_buzz(
        *read_tables(spark, data_dir, *buzz.INPUT_TABLE_NAMES), span, retailer
    )
    return buzz.lagged_correlation(daily_df)


def buzz_peak_uplift(
    spark: SparkSession, data_dir: str, retailer: str = RETAILER
) -> DataFrame:
    """Compute week-over-week sales uplift around each line's most-mentioned day of the year."""
    return buzz.peak_uplift(
        *read_tables(spark, data_dir, *buzz.INPUT_TABLE_NAMES), retailer
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to its reply thread."""
    return replies.build_threads(read_table(spark, data_dir, "posts"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank, giving more weight to replies from influential authors."""
    return replies.compute_influence(read_table(spark, data_dir, "posts"))


def author_profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each author's profile versions with their validity intervals."""
    versions = profiles.build_profile_history(read_table(spark, data_dir, "posts"))
    return save_snapshot(
        versions, f"{resolve_output_folder(spark, output)}/author_profile_history"
    )
