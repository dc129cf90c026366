"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from shelfpulse.llm import incidence, jaccard
from shelfpulse.llm.incidence import SimilaritySettings
from shelfpulse.llm.queries import near_duplicates
from shelfpulse.llm.tiles import label_components, find_tile_links
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_as_dict,
    with_edge_case_rows,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent=75):
    return [
        (left, right, overlap, overlap / union)
        for left, right in combinations(sorted(sets), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= threshold_percent * (union := len(sets[left] | sets[right]))
    ]


def brute_force_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right, *_ in brute_force_similar_pairs(sets):
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    return sorted((doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Build clusters, a transitive chain and shared passages, with many near-threshold pairs."""
    rng = Random(1)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            apply_random_edits(generate_text(seed, 90), rng, rng.randrange(5))
            for seed in (1, 2) * 40
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)],
        *[
            f"{generate_text(4, 70)} {generate_text(100 + length, length)}"
            for length in range(5, 30)
        ],
        *[generate_text(5, length) for length in (7, 8)],
        *[generate_text(6, length) for length in (78, 104)],
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.fixture
def tiny_blocks(monkeypatch, large_table_plans):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 6)
    monkeypatch.setattr(incidence, "HOT_COLUMN_ROWS", 10)
    monkeypatch.setattr(incidence, "MAX_HOT_COLUMNS", 100)


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    expected = brute_force_groups(
        read_as_dict(medium_dir, "documents", "doc_id", "text")
    )
    assert rows(near_duplicates(spark, medium_dir).drop("class_id")) == expected


def test_groups_are_exact_when_clusters_and_hot_columns_are_split(
    spark, tangled, tiny_blocks
):
    groups_df = jaccard.find_near_duplicate_groups(
        make_documents(spark, with_edge_case_rows(tangled))
    )
    assert rows(groups_df.drop("class_id")) == brute_force_groups(tangled)


def test_finds_all_similar_pairs_of_distinct_sets(spark, tangled, tiny_blocks):
    sets = {doc_id: shingles(text, 3) for doc_id, text in tangled.items()}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
        if shingle_set
    }

    pairs_df, members_df = jaccard.find_similar_pairs(
        make_documents(spark, tangled.items()), SimilaritySettings(3, 80)
    )

    assert rows(pairs_df) == brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 80
    )
    assert rows(members_df) == [
        (doc_id, len(shingle_set), min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in sorted(sets.items())
    ]


def test_finds_all_pairs_across_full_blocks(spark):
    rng = Random(2)
    texts = {
        doc_id: f"{apply_random_edits(generate_text(1, 90), rng, 2)} own{doc_id}"
        for doc_id in range(600)
    }
    pairs_df, _ = jaccard.find_similar_pairs(make_documents(spark, texts.items()))
    assert rows(pairs_df) == brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in texts.items()}
    )


@pytest.mark.parametrize("own_words", [1, 15], ids=["near copies", "one template"])
def test_single_cluster_needs_no_cross_block_tiles(spark, tiny_blocks, own_words):
    shared_prefix = generate_text(999, 60)
    cluster_df = make_documents(
        spark,
        [(n, f"{shared_prefix} {generate_text(n, own_words)}-{n}") for n in range(120)],
    )
    blocks_df = jaccard._assign_blocks(
        incidence.build_incidence_matrix(cluster_df, SimilaritySettings()).rows, 75
    )
    assert rows(blocks_df.agg(count("*"), count_distinct("block") > 10)) == [
        (120, True)
    ]
    assert jaccard._build_cross_block_tiles(blocks_df).isEmpty()


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None}])
def test_corpus_without_words_has_no_near_duplicates(spark, texts):
    groups_df = jaccard.find_near_duplicate_groups(make_documents(spark, texts.items()))
    assert rows(groups_df) == [(doc_id, 0, doc_id, doc_id) for doc_id in texts]


def test_sparse_and_dense_overlaps_match_matrix_product():
    rng = np.random.default_rng(0)
    mask = rng.random((120, 1500)) < np.repeat([0.01, 0.5], [300, 1200])
    weights = rng.integers(1, 9, 1500)
    columns = list(map(np.flatnonzero, mask))
    matrix = pa.table(
        {
            "size": mask @ weights,
            "columns": columns,
            "weights": [weights[c] for c in columns],
        }
    )
    *_, overlaps = find_tile_links(matrix[:50], matrix[50:], percent=1)
    assert (overlaps.reshape(50, 70) == (mask[:50] * weights) @ mask[50:].T).all()


def test_labels_shuffled_path_with_minimum_node_id():
    path = np.random.default_rng(0).permutation(500) + 1
    assert label_components(502, path[1:], path[:-1]).tolist() == [0, *[1] * 500, 501]
