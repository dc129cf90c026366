"""Test nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from shelfpulse.llm.neighbours import (
    IndexSettings,
    build_vector_index,
    find_nearest_neighbours,
    recall,
)
from shelfpulse.llm.queries import nearest_embeddings
from tests.comparison import rows
from tests.llm.samples import read_as_dict, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine(left, right):
    return np.dot(left, right) / math.sqrt(np.dot(left, left) * np.dot(right, right))


def brute_force_neighbours(vectors, query_ids):
    for query_id in query_ids:
        candidates = [
            (-cosine(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        ]
        nearest = sorted(pair for pair in candidates if pair[1] != query_id)[:5]
        for rank, (negated_score, vec_id) in enumerate(nearest, 1):
            yield query_id, rank, vec_id, pytest.approx(-negated_score, abs=1e-12)


def test_sample_embeddings_meet_recall_target(spark, large_dir):
    embeddings = read_as_dict(large_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(embedding) for vec_id, embedding in embeddings.items()}
    expected = list(brute_force_neighbours(vectors, range(0, len(vectors), 50)))

    actual = rows(nearest_embeddings(spark, large_dir))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(score - cosine(vectors[query_id], vectors[vec_id])) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_zero_miss_probability_is_exact_across_segments_and_blocks(tables, output):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate([*rng.normal(size=(200, 8)), *[np.arange(8.0)] * 100]))
    vectors_df = tables.of(
        VECTOR_SCHEMA,
        *[(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
    )
    index = build_vector_index(vectors_df, output, IndexSettings(segment_rows=70))
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    exact_df = find_nearest_neighbours(
        index, queries_df, miss_chance=0, block_bytes=600
    )

    assert rows(exact_df) == list(brute_force_neighbours(vectors, range(0, 300, 20)))
    assert recall(find_nearest_neighbours(index, queries_df), exact_df) >= 0.95


def test_breaks_ties_by_smallest_id_across_segments_in_one_task(tables, output):
    vectors_df = tables.of(
        VECTOR_SCHEMA, *[(vec_id, [0.1, 0.2, 0.7]) for vec_id in range(200)]
    )
    index = build_vector_index(
        vectors_df, output, IndexSettings(segment_rows=20)
    ).coalesce(1)
    neighbours_df = find_nearest_neighbours(index, vectors_df.filter("vec_id = 2"))
    assert [vec_id for _, _, vec_id, _ in rows(neighbours_df)] == [0, 1, 3, 4, 5]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    tables, output
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        *[(3, [0.0, 2.0])] * 2,
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = tables.of(
        VECTOR_SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])
    )
    vectors_df = with_conflicting_columns(vectors_df)

    assert rows(
        find_nearest_neighbours(build_vector_index(vectors_df, output), vectors_df)
    ) == [
        (1, 1, 3, 0),
        (1, 2, 2, -1),
        (2, 1, 3, 0),
        (2, 2, 1, -1),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_empty_index_or_queries_return_no_rows(tables, output):
    vectors_df = tables.of(VECTOR_SCHEMA, (1, [1.0]))
    empty_df = tables.of(VECTOR_SCHEMA)
    assert (
        rows(
            find_nearest_neighbours(
                build_vector_index(empty_df, f"{output}/none"), vectors_df
            )
        )
        == []
    )
    assert (
        rows(
            find_nearest_neighbours(
                build_vector_index(vectors_df, f"{output}/some"), empty_df
            )
        )
        == []
    )
