"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows and the number of iterations is polylogarithmic. Neighbours are only aggregated with
``min``, and joins salt hubs (high-degree nodes), so no single task receives all of a hub's edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
    xxhash64,
)

from shelfpulse.operators.joins import hot_key_threshold, salted_join
from shelfpulse.sinks.scratch import materialize_to_parquet


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the smallest node reachable from it.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize_to_parquet(
        edges_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    degree_threshold = hot_key_threshold(edges.count())
    while True:
        converged, hub_hashes = _check_convergence_and_hubs(edges, degree_threshold)
        if converged:
            break
        edges = materialize_to_parquet(
            _small_star(_large_star(edges, hub_hashes), hub_hashes)
        )
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hub_hashes: Sequence[int]) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", hub_hashes)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hub_hashes: Sequence[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], "inner", hub_hashes)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _check_convergence_and_hubs(
    edges: DataFrame, degree_threshold: int
) -> tuple[bool, list[int]]:
    """Return a convergence flag and the hashes of nodes whose degree exceeds ``degree_threshold``.

    The graph has converged when every component is a star, i.e. every node with a smaller
    neighbour has degree 1.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    converged = count_if((col("is_high") == 1) & (col("links") > 1)) == 0
    hub_hashes = collect_list(when(col("links") > degree_threshold, xxhash64("node")))
    return tuple(degrees.agg(converged, hub_hashes).first())
