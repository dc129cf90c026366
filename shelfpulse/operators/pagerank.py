"""Weighted PageRank as a sparse linear system solved with joins.

Given the damped transition matrix M, the scores solve x = 1 + Mx and are normalized to sum to 1,
which accounts for dangling nodes. If even two nodes link only to each other, power iteration needs
over a hundred multiplications by M. This module uses restarted GMRES (Saad and Schultz, 1986): each
restart cycle performs a dozen multiplications and takes the linear combination that minimizes the
residual, so such closed loops have little effect on convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfpulse.functions.numbers import sum_or_zero
from shelfpulse.operators.joins import (
    SALT_COLUMN,
    find_skewed_key_hashes,
    salted_join,
    replicate_for_salts,
    add_salt,
)
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.sinks.scratch import materialize, materialize_to_parquet

# Matrix-vector multiplications per restart cycle.
_STEPS_PER_CYCLE = 12
# Columns holding the Krylov vectors: the residual r, then Mr, MMr and so on.
_POWER_COLUMNS = [f"r{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` to within a relative error of about ``tolerance``.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. Both DataFrames
    are read more than once.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    hot_hashes = find_skewed_key_hashes(edges, ["source"])
    matrix = _build_transition_matrix(edges, damping, hot_hashes).persist()
    try:
        state = nodes.select("node", lit(0.0).alias("x"), lit(1.0).alias("r0"))
        max_residual = 1.0
        while max_residual > tolerance:
            state, max_residual = _compute_next_state(
                materialize_to_parquet(_with_residual_powers(state, matrix, hot_hashes))
            )
    finally:
        matrix.unpersist()
    scores = state.select("node", (col("x") + col("r0")).alias("score"))
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.withColumn("score", col("score") / total)


def _build_transition_matrix(
    edges: DataFrame, damping: float, hot_hashes: Sequence[int]
) -> DataFrame:
    """Compute the damped ``share`` of a ``node``'s score that is propagated to each ``target``.

    The matrix is partitioned and sorted by join key once, so multiplying shuffles only the vector.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = salted_join(
        edges, out_weights, ["source"], "inner", hot_hashes
    ).select(col("source").alias("node"), "target", share)
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = add_salt(transitions, ["node"], hot_hashes)
    return salted.repartition(num_partitions, "node", SALT_COLUMN).sortWithinPartitions(
        "node", SALT_COLUMN
    )


def _multiply(
    matrix: DataFrame, vector: DataFrame, hot_hashes: Sequence[int]
) -> DataFrame:
    joined = matrix.hint("merge").join(
        replicate_for_salts(vector, ["node"], hot_hashes), ["node", SALT_COLUMN]
    )
    dot_product = F.sum(col("share") * col("value")).alias("value")
    return joined.groupBy(col("target").alias("node")).agg(dot_product)


def _with_residual_powers(
    state: DataFrame, matrix: DataFrame, hot_hashes: Sequence[int]
) -> DataFrame:
    """Add the Krylov vectors (Mr, MMr and so on) to the state as columns."""
    vector = state.select("node", col("r0").alias("value"))
    krylov_vectors = []
    for name in _POWER_COLUMNS[1:]:
        vector = materialize(_multiply(matrix, vector, hot_hashes))
        krylov_vectors.append(vector.withColumnRenamed("value", name))
    sums = [sum_or_zero(name).alias(name) for name in ("x", *_POWER_COLUMNS)]
    return union_by_name(state, *krylov_vectors).groupBy("node").agg(*sums)


def _compute_next_state(powers: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its maximum absolute residual.

    Falls back to power iteration (all weights 1) when that gives a smaller L1 residual. Power
    iteration always reduces the residual, so the solver cannot stagnate.
    """
    candidate_weights = [
        _solve_least_squares_weights(powers),
        np.ones(_STEPS_PER_CYCLE),
    ]
    residuals = [
        _weighted_sum(np.append(1.0, w) - np.append(w, 0.0)) for w in candidate_weights
    ]
    norms = powers.agg(
        *[
            struct(F.sum(F.abs(r)).alias("sum"), F.max(F.abs(r)).alias("max"))
            for r in residuals
        ]
    ).first()
    best_index = int(np.argmin([norm.sum or 0.0 for norm in norms]))
    estimate = col("x") + _weighted_sum(candidate_weights[best_index])
    state = powers.select(
        "node", estimate.alias("x"), residuals[best_index].alias("r0")
    )
    return state, norms[best_index].max or 0.0


def _solve_least_squares_weights(powers: DataFrame) -> np.ndarray:
    """Solve the normal equations for the weights that minimize the residual.

    Adding a Krylov vector v to x reduces the residual by v - Mv.
    """
    deltas = [
        f"({current} - {following})"
        for current, following in zip(_POWER_COLUMNS, _POWER_COLUMNS[1:])
    ]
    factors = [*deltas, "r0"]
    upper_indices = np.triu_indices(_STEPS_PER_CYCLE, m=_STEPS_PER_CYCLE + 1)
    dot_products = powers.selectExpr(
        *[f"sum({factors[i]} * {factors[j]})" for i, j in zip(*upper_indices)]
    )
    system = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE + 1))
    system[upper_indices] = [value or 0.0 for value in dot_products.first()]
    gram = system[:, :-1] + np.triu(system[:, :-1], 1).T
    rhs = system[:, -1]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-12)[0]
        / scale
    )


def _weighted_sum(weights: np.ndarray) -> Column:
    return sum(
        col(name) * float(weight) for name, weight in zip(_POWER_COLUMNS, weights)
    )
