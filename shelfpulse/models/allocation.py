"""Latent Dirichlet allocation over hashed terms, using batch variational Bayes (Blei et al., 2003).

Each iteration reads every document, whereas MLlib's online optimizer samples with replacement.
Tasks compute each term's topic responsibilities and Spark sums them per feature. Only the sums are
collected to the driver: at most ``NUM_FEATURES`` rows, regardless of corpus or vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, pmod, transform

from shelfpulse.models.training import SEED

NUM_FEATURES = 1 << 19

_TOPIC_PRIOR = 0.1
_TERM_PRIOR = 0.05
_STEPS_PER_TEXT = 12
# Responsibilities are summed in fixed point, so the totals do not depend on partitioning.
_FIXED_POINT_SCALE = 1 << 16


def hash_terms(terms: Column | str) -> Column:
    """Hash every term to a feature index. Collisions can occur in large vocabularies."""
    return transform(terms, lambda term: pmod(F.hash(term), NUM_FEATURES))


@dataclass(frozen=True)
class TopicModel:
    """Per-topic weights for each of the observed ``features``, which are sorted ascending."""

    features: np.ndarray
    weights: np.ndarray

    def main_topic(self, spark: SparkSession, features: Column | str) -> Column:
        """Return the dominant topic of a training document, or null if it has no terms."""
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("int")
        def predict_topic(docs: pa.Array) -> pa.Array:
            lengths, _, responsibilities = broadcast_model.value.divide(docs)
            topics = np.zeros(len(docs), np.int32)
            topics[lengths > 0] = _sum_per_text(responsibilities, lengths).argmax(
                axis=1
            )
            return pa.array(topics, mask=lengths == 0)

        return predict_topic(features)

    def divide(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document lengths, plus each term's ``weights`` row and topic responsibilities."""
        lengths = docs.value_lengths().to_numpy()
        row_indices = np.searchsorted(self.features, docs.flatten().to_numpy())
        weights = self.weights[row_indices]
        responsibilities = _normalize_rows(weights)
        for _ in range(_STEPS_PER_TEXT):
            doc_topic_weights = _exp_digamma(
                _TOPIC_PRIOR + _sum_per_text(responsibilities, lengths)
            )
            responsibilities = _normalize_rows(
                weights * np.repeat(doc_topic_weights, lengths[lengths > 0], axis=0)
            )
        return lengths, row_indices, responsibilities


def fit_topics(
    docs: DataFrame, num_topics: int, num_iterations: int = 16
) -> TopicModel:
    """Fit ``num_topics`` topics to the ``features`` column, which is scanned once per iteration."""
    docs = docs.select("features")
    distinct_features = docs.select(explode("features")).distinct().toArrow()
    features = np.sort(distinct_features.column(0).to_numpy())
    model = TopicModel(
        features, np.random.default_rng(SEED).gamma(4, size=(len(features), num_topics))
    )
    for _ in range(num_iterations if len(features) else 0):
        smoothed_counts = _TERM_PRIOR + _expected_counts(docs, model)
        model = TopicModel(
            features,
            _exp_digamma(smoothed_counts) / _exp_digamma(smoothed_counts.sum(axis=0)),
        )
    return model


def _expected_counts(docs: DataFrame, model: TopicModel) -> np.ndarray:
    """Compute the expected count of each feature in each topic across all documents."""
    topic_cols = [f"topic{i}" for i in range(model.weights.shape[1])]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scaled_counts = np.zeros(broadcast_model.value.weights.shape, np.int64)
        for batch in batches:
            _, row_indices, responsibilities = broadcast_model.value.divide(
                batch.column(0)
            )
            np.add.at(
                scaled_counts,
                row_indices,
                np.rint(responsibilities * _FIXED_POINT_SCALE).astype(np.int64),
            )
        nonzero_rows = np.flatnonzero(scaled_counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *scaled_counts[nonzero_rows].T], ["row", *topic_cols]
        )

    partial_sums = docs.mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in ["row", *topic_cols])
    )
    totals = partial_sums.groupBy("row").sum(*topic_cols).toArrow().sort_by("row")
    broadcast_model.unpersist()
    return np.column_stack(totals.columns[1:]) / _FIXED_POINT_SCALE


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the per-term ``values`` for each non-empty document."""
    return np.add.reduceat(values, (np.cumsum(lengths) - lengths)[lengths > 0])


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to four digits.

    Evaluates the asymptotic series at x + 3, then applies the recurrence back to x.
    """
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3)) / np.exp(
        1 / x + 1 / (x + 1) + 1 / (x + 2)
    )
