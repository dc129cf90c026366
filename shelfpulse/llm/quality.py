"""A document quality classifier: kernel ridge regression on text statistics, then calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). The normal equations are summed across partitions, so all
labelled documents are used in one pass. Isotonic regression then maps scores to probabilities. It
is fitted on leave-one-out scores, which have a closed form for ridge regression.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    zeroifnull,
)

from shelfpulse.llm.arrays import from_list_array, to_list_array
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.sums import sum_partition_vectors
from shelfpulse.llm.text_statistics import STATISTICS, compute_text_statistics
from shelfpulse.llm.words import iter_text_chunks
from shelfpulse.sinks.scratch import written_for_now

# Minimum score for a document to be classified as high quality.
ACCEPT_THRESHOLD = 0.5

# Scores in [0, 1] are quantized into this many steps before calibration.
_CALIBRATION_STEPS = 1000
# Floor on the standard deviation, so scaling does not amplify near-constant training statistics.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters; ``bandwidth`` is in standard deviations of the statistics."""

    features: int = 512
    bandwidth: float = 4.0
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate the kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, means: np.ndarray, stddevs: np.ndarray, settings: KernelSettings
    ) -> "FourierFeatures":
        rng = np.random.default_rng(settings.seed)
        scale = settings.bandwidth * np.maximum(stddevs, _MIN_SPREAD)
        frequencies = rng.normal(size=(len(scale), settings.features)) / scale[:, None]
        phases = rng.uniform(0, 2 * np.pi, settings.features) - means @ frequencies
        return cls(frequencies, phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model on mean-centred labels, with an isotonic score-to-probability curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    curve: tuple[np.ndarray, np.ndarray] = ((0.0, 1.0), (0.0, 1.0))

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality, treating null as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            raw_scores = [
                self.features(compute_text_statistics(chunk["text"])) @ self.weights
                for chunk in chunks
            ]
            return pa.array(
                np.interp(
                    self.mean_label + np.concatenate([[], *raw_scores]), *self.curve
                )
            )

        # Marked nondeterministic so Spark does not inline it into a filter and evaluate it twice.
        return arrow_udf(predict_proba, "double").asNondeterministic()(
            text.cast("string")
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit a model that predicts ``quality`` (0 or 1) from text, joining ``labels`` on ``doc_id``.

    Null labels and ids are ignored, multiple labels for a document are averaged, and documents are
    deduplicated. If all labels agree, every text gets that label as its score. With no labels,
    every text scores ``ACCEPT_THRESHOLD``, so nothing is rejected.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    doc_stats = select_document_texts(docs).mapInArrow(
        _compute_statistics, "doc_id long, values array<double>"
    )
    with written_for_now(
        doc_stats.join(doc_labels.dropna(), "doc_id").drop("doc_id")
    ) as examples:
        columns = [col("values")[i] for i in range(len(STATISTICS))]
        mean_label, means, stddevs = examples.agg(
            coalesce(avg("label"), lit(ACCEPT_THRESHOLD)),
            array(*[zeroifnull(avg(column)) for column in columns]),
            array(*[zeroifnull(stddev_pop(column)) for column in columns]),
        ).first()
        features = FourierFeatures.drawn(np.array(means), np.array(stddevs), settings)
        n_features = settings.features
        equations = sum_partition_vectors(
            examples,
            partial(_normal_equations, features, mean_label),
            n_features * (n_features + 1),
        ).reshape(n_features, n_features + 1)
        inverse = _ridge_inverse(equations[:, :n_features], settings.ridge)
        model = QualityModel(features, inverse @ equations[:, n_features], mean_label)
        bins = (
            examples.mapInArrow(
                partial(_leave_one_out_scores, model, inverse),
                "score double, label double",
            )
            .groupBy(F.round(col("score") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS)
            .agg(avg("label"), F.count("*"))
            .collect()
        )
    return replace(model, curve=fit_isotonic_curve(bins)) if bins else model


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to (score, mean label, count) bins by pooling adjacent violators."""
    scores, pools = [], []
    for score, mean, count in sorted(bins):
        scores.append(score)
        pool = np.array([mean * count, count, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    label_sums, counts, widths = np.transpose(pools)
    return np.array(scores), np.repeat(label_sums / counts, widths.astype(int))


def _ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    # Avoid numpy.linalg.inv: its threaded LU can deadlock in a process that forked to start Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + ridge) @ eigenvectors.T


def _compute_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        values = compute_text_statistics(chunk["text"]).reshape(-1)
        lengths = np.full(chunk.num_rows, len(STATISTICS))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "values": to_list_array(values, lengths)}
        )


def _iter_examples(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = from_list_array(batch["values"])[0].reshape(-1, len(STATISTICS))
        yield features(statistics), batch["label"].to_numpy()


def _normal_equations(
    features: FourierFeatures, mean_label: float, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    n_features = len(features.phases)
    equations = np.zeros((n_features, n_features + 1))
    for inputs, labels in _iter_examples(features, batches):
        equations[:, :n_features] += inputs.T @ inputs
        equations[:, n_features] += inputs.T @ (labels - mean_label)
    return equations.reshape(-1)


def _leave_one_out_scores(
    model: QualityModel, inverse: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the score each example would get from a model fitted without it."""
    for inputs, labels in _iter_examples(model.features, batches):
        leverage = np.einsum("ij,ij->i", inputs @ inverse, inputs)
        residuals = (labels - model.mean_label - inputs @ model.weights) / (
            1 - leverage
        )
        yield pa.record_batch(
            {"score": np.clip(labels - residuals, 0, 1), "label": labels}
        )
