"""Author profile history (SCD Type 2) derived from posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, col, count_if, explode, when

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.social.posts import author_columns


def build_profile_history(posts: DataFrame) -> DataFrame:
    """Return one version per run of an author's consecutive posts with the same profile.

    A version is valid from its first post until the first post of the next version. Each author's
    posts are sorted in slices, so a high-volume author does not cause skew in a single task.
    """
    snapshots = (
        posts.filter(all_not_null("author_id", "author"))
        .select("author_id", "created_at", "post_id", "author")
        .distinct()
    )
    is_change = ~col("author").eqNullSafe(col("author_before"))
    versioned = (
        sort_within_groups(snapshots, ["author_id"], ["created_at", "post_id"])
        .with_previous("author_before", "author")
        .with_running_sums(own_version=is_change.cast("int"))
        .rows()
    )
    # Also assign each version's first post to the previous version to set its valid_to.
    version = col("own_version").cast("int")
    versions = when(is_change & (version > 1), array(version, version - 1)).otherwise(
        array(version)
    )
    is_own_version = col("version") == version
    return (
        versioned.withColumn("version", explode(versions))
        .groupBy("author_id", "version")
        .agg(
            any_value(when(is_own_version, col("author")), True).alias("author"),
            F.min("created_at").alias("valid_from"),
            F.max(when(~is_own_version, col("created_at"))).alias("valid_to"),
            count_if(is_own_version).alias("post_count"),
        )
        .select(
            "author_id",
            "version",
            *author_columns(),
            "valid_from",
            "valid_to",
            "post_count"
        )
    )
