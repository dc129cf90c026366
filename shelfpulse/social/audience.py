"""Audience breakdown, reach and overlap for each product line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.functions.text import normalize_text
from shelfpulse.operators.matching import join_on_phrase
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.schemas import BIGINT, BINARY, PERIOD, struct
from shelfpulse.sinks.tables import AppendTable
from shelfpulse.social.posts import RETAILER, mentions

# Sketches with 2**14 buckets have a standard error of 0.8%, so 5% is over six standard errors.
_SKETCH_BITS = 14


def audience_facets(
    posts: DataFrame, lines: DataFrame, retailer: str = RETAILER
) -> DataFrame:
    """Count posts and distinct authors per line by location, verified status and source app."""
    facets = {
        "location": normalize_text("author.location"),
        "verified": col("author.verified").cast("string"),
        "source": col("source_app"),
    }
    facet_columns = [column.alias(name) for name, column in facets.items()]
    return (
        mentions(posts, lines, "author_id", *facet_columns, retailer=retailer)
        .unpivot(["line_id", "author_id"], list(facets), "facet", "facet_value")
        .groupBy("line_id", "facet", "facet_value")
        .agg(
            count("*").alias("post_count"),
            count_distinct("author_id").alias("author_count"),
        )
    )


class LineReach:
    """Monthly HyperLogLog sketches of each line's authors, up to about 16 kB each.

    Sketches merge like set unions, so batch boundaries, late data and duplicates do not matter.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = struct(PERIOD, line_id=BIGINT, authors=BINARY)
        self.table = AppendTable(spark, f"{folder}/line_reach_sketches", schema)

    def add(self, posts: DataFrame, lines: DataFrame, retailer: str = RETAILER) -> None:
        """Append the monthly sketches for a batch of posts."""
        sketch = hll_sketch_agg("author_id", _SKETCH_BITS).alias("authors")
        group_keys = ["line_id", *PERIOD_KEYS]
        line_mentions = with_period(
            _mentions_with_authors(posts, lines, retailer), "created_at"
        )
        self.table.append(line_mentions.groupBy(group_keys).agg(sketch))

    def by_year(self) -> DataFrame:
        """Estimate distinct authors per line and year; a null year marks the all-time total."""
        author_count = hll_sketch_estimate(hll_union_agg("authors")).alias(
            "author_count"
        )
        grouping_sets = [["line_id", "year"], ["line_id"]]
        return (
            self.table.read()
            .groupingSets(grouping_sets, "line_id", "year")
            .agg(author_count)
        )


def audience_overlap(
    posts: DataFrame, lines: DataFrame, retailer: str = RETAILER
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of lines with authors.

    Posts are aggregated to one theta sketch per line before the self-join, so its cost does not
    depend on the number of authors or on how many lines an author mentions.
    """
    sketches = (
        _mentions_with_authors(posts, lines, retailer)
        .groupBy("line_id")
        .agg(theta_sketch_agg("author_id", _SKETCH_BITS).alias("authors"))
    )
    ranked = (
        sort_within_groups(sketches, [], ["line_id"])
        .with_running_sums(place=lit(1))
        .rows()
    )
    preceding_ranks = explode(sequence(lit(1).cast("bigint"), col("place") - 1))
    left = ranked.selectExpr("line_id AS line_id_a", "authors AS a", "place")
    right = ranked.filter("place > 1").withColumn("place", preceding_ranks)
    union_size = theta_sketch_estimate(theta_union("a", "authors", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "authors"))
    return (
        left.join(right, "place")
        .select("line_id_a", "line_id", union_size, intersection_size)
        .toDF("line_id_a", "line_id_b", "either_count", "both_count")
        .withColumn("both_count", least("both_count", "either_count"))
    )


def _mentions_with_authors(
    posts: DataFrame, lines: DataFrame, retailer: str
) -> DataFrame:
    """Join posts that have an author to the lines they mention.

    Sketches ignore duplicates, so deduplication is skipped to avoid a shuffle.
    """
    authored_posts = posts.filter(col("author_id").isNotNull())
    return join_on_phrase(authored_posts, "short_text", lines, "line", retailer)
