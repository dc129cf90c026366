"""Compute roots and depths in a forest of child-parent edges using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from shelfpulse.operators.joins import (
    fits_broadcast,
    find_skewed_key_hashes,
    salted_join,
)
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.sinks.scratch import materialize_to_parquet

# Broadcast joins need no shuffle, so each pass over a small forest performs several pointer jumps.
_BROADCAST_JUMPS = 7


def find_roots(edges: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Return each child as ``node``, with its ``root`` and its ``depth`` from that root.

    ``edges`` has one row per child; a parent that never appears as a child is a root. Root and
    depth are null for nodes whose ancestor chain leads into a cycle.

    Each pass points unresolved nodes at their ancestor's ancestor, so a chain of length n takes at
    most about log2(n) passes. A pass always resolves the topmost unresolved node of an acyclic
    chain, so if a pass makes no progress, all remaining nodes lead into cycles.
    """
    unresolved = materialize_to_parquet(
        edges.select(
            col(child_col).alias("node"),
            col(parent_col).alias("ancestor"),
            lit(1).cast("bigint").alias("depth"),
            lit(False).alias("at_root"),
        )
    )
    # The ancestor lookup always has one row per child, so one size check covers every pass.
    run_pass = _broadcast_pass if fits_broadcast(unresolved) else _shuffled_pass
    resolved_dfs: list[DataFrame] = []
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count not in (0, previous_count):
        ancestors = union_by_name(unresolved, *resolved_dfs).toDF(
            "ancestor", "next", "further", "reaches_root"
        )
        updated = materialize_to_parquet(run_pass(unresolved, ancestors))
        resolved_dfs.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return union_by_name(unresolved, *resolved_dfs).select(
        "node",
        when(col("at_root"), col("ancestor")).alias("root"),
        when(col("at_root"), col("depth")).alias("depth"),
    )


def _broadcast_pass(climbing: DataFrame, above: DataFrame) -> DataFrame:
    for _ in range(_BROADCAST_JUMPS):
        climbing = _jump_pointers(climbing.join(broadcast(above), "ancestor", "left"))
    return climbing


def _shuffled_pass(climbing: DataFrame, above: DataFrame) -> DataFrame:
    """Perform one pointer jump using a salted join.

    When few unresolved nodes remain, a broadcast semi join prefilters the ancestor lookup, so the
    rest of the forest is scanned but not shuffled.
    """
    ancestor_keys = climbing.select("ancestor")
    if fits_broadcast(ancestor_keys):
        above = above.join(broadcast(ancestor_keys), "ancestor", "left_semi")
    hot_hashes = find_skewed_key_hashes(climbing, ["ancestor"])
    return _jump_pointers(
        salted_join(climbing, above, ["ancestor"], "left", hot_hashes)
    )


def _jump_pointers(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "node",
        "coalesce(next, ancestor) AS ancestor",
        "depth + coalesce(further, 0) AS depth",
        "coalesce(reaches_root, true) AS at_root",
    )
