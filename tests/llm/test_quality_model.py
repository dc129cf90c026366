"""Tests for the quality classifier against held-out labels and reference formulas."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfpulse.llm import quality
from shelfpulse.llm.queries import quality_scores
from shelfpulse.llm.sums import sum_partition_vectors
from shelfpulse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.comparison import column, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_as_dict,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, medium_dir):
    labels = read_as_dict(medium_dir, "labels", "doc_id", "quality")
    scored = rows(quality_scores(spark, medium_dir))
    test_set = [
        (labels[n], score)
        for n, held_out, score, _ in scored
        if held_out and n in labels
    ]

    assert [row[:2] for row in scored] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in range(1000)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    for target in (0, 1):
        assert (
            np.mean(
                [
                    (score >= 0.5) == target
                    for label, score in test_set
                    if label == target
                ]
            )
            > 0.9
        )
    assert np.mean([(label - score) ** 2 for label, score in test_set]) < 0.02


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, tables):
    good = [generate_text(n, 50 + n) for n in range(30)]
    junk = ["$$$ " * (50 + n) for n in range(30)]
    docs = make_documents(
        spark, with_edge_case_rows(dict(enumerate(good + junk + EDGE_CASE_TEXTS)))
    )
    labels = [
        *[(n, int(n < 30)) for n in range(1, 59)],
        (1, 1),
        (0, None),
        (None, 0),
        (999, 0),
    ]

    model = quality.fit_quality_model(docs, tables.of(LABEL_SCHEMA, *labels))
    scores = column(docs.select(model.score(col("text"))))

    assert (scores[0], scores[59]) == (1, 0)
    assert scores[60] == scores[61]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (3, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, tables, labels, score):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    score_col = quality.fit_quality_model(docs, tables.of(LABEL_SCHEMA, *labels)).score(
        col("text")
    )
    assert set(column(docs.select(score_col))) == {score}
    assert column(make_documents(spark, []).select(score_col)) == []


def test_computes_statistics_for_short_and_null_text():
    text_stats, null_stats = compute_text_statistics(
        pa.array(["Go go!\nGo go!\nno no", None])
    )
    stats = dict(zip(STATISTICS, text_stats, strict=True))
    assert stats["upper_case"] == stats["exclamations"] == 2 / 19
    assert (stats["distinct_words"], stats["doubled_words"]) == (3 / 6, 1 / 6)
    assert stats["repeated_lines"] == 1 / 3
    assert not null_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    settings = quality.KernelSettings(features=20_000, bandwidth=2)
    features = quality.FourierFeatures.drawn(np.ones(3), np.ones(3), settings)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_adjacent_violators_by_weight():
    scores, probabilities = quality.fit_isotonic_curve(
        [(0.9, 1, 1), (0.1, 0, 2), (0.4, 1, 1), (0.5, 0, 3)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.1, 0.4, 0.5, 0.9],
        [0, 0.25, 0.25, 1],
    )


def test_sums_multi_chunk_vectors_across_partitions(spark):
    def compute_partition_vector(batches):
        return np.arange(70_000) * sum(batch.num_rows for batch in batches)

    total = sum_partition_vectors(
        spark.range(10, numPartitions=4), compute_partition_vector, 70_000
    )
    assert (total == np.arange(70_000) * 10).all()
