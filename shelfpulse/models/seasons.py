"""K-means clustering of (brand, line) pairs by seasonality."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    transform,
)

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import row_count
from shelfpulse.models.training import SEED, repartition_deterministically
from shelfpulse.sinks.scratch import materialize

_INIT_MODES = ("k-means||", "random", "random", "random", "random")


def cluster_by_seasonality(
    sales: DataFrame, num_clusters: int = 4, min_records: int = 24
) -> DataFrame:
    """Cluster pairs with at least ``min_records`` records by their calendar month distribution."""
    monthly_counts = array(*[count_if(col("month") == month) for month in range(1, 13)])
    pairs = materialize(
        sales.filter(all_not_null("brand_id", "line_id", "sold_at"))
        .withColumn("month", F.month("sold_at"))
        .groupBy("brand_id", "line_id")
        .agg(row_count(), monthly_counts.alias("counts"))
        .filter(col("row_count") >= min_records)
        .select(
            "brand_id",
            "line_id",
            "row_count",
            array_position("counts", array_max("counts"))
            .cast("int")
            .alias("peak_month"),
            transform("counts", lambda count: count / col("row_count")).alias(
                "profile"
            ),
        )
    )
    # Deduplicate profiles into weighted points, so no two initial centroids can coincide.
    profiles = pairs.groupBy("profile").count()
    num_profiles = profiles.count()
    if min(num_clusters, num_profiles) < 2:
        return pairs.drop("profile").withColumn("cluster", lit(0))
    points = repartition_deterministically(profiles, "profile", num_profiles)
    model = _fit_kmeans(
        points.withColumn("features", array_to_vector("profile")),
        min(num_clusters, num_profiles),
    )
    clustered = model.transform(
        pairs.withColumn("features", array_to_vector("profile"))
    )
    return clustered.drop("profile", "features")


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying in the rare case that a cluster ends up empty."""
    for attempt, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=num_clusters,
            initMode=init_mode,
            seed=SEED + attempt,
            maxIter=100,
            tol=1e-5,
            weightCol="count",
            predictionCol="cluster",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )
