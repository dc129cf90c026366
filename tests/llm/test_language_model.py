"""Test the language model against reference unigram counts and on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm import language_model
from shelfpulse.llm.maxent import MaxentModel, MaxentSettings, tokenize
from shelfpulse.llm.queries import language_model_scores
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_as_dict,
    with_edge_case_rows,
)

SMALL_MODEL_SETTINGS = MaxentSettings(classes=4, class_size=6, hash_bits=10, epochs=2)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            base_score, rel=1e-10, abs=1e-9
        )


def test_counts_are_exact_and_context_improves_held_out_scores(spark, medium_dir):
    texts = read_as_dict(medium_dir, "documents", "doc_id", "text")
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    }
    scores = language_model_scores(spark, medium_dir).toPandas().sort_values("doc_id")

    actual = scores[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        False, None
    )
    assert list(actual) == list(reference_unigram_scores(train_texts.values(), texts))
    assert set(scores.train_tokens) == {
        sum(len(tokens(text)) for text in train_texts.values())
    }
    held_out = scores[scores.held_out]
    assert set(held_out.doc_id) == texts.keys() - train_texts.keys()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_learns_word_order_and_looks_up_rare_words_by_join(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 7)
    train_texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *["red fox jumps very high"] * 300])
    )
    eval_texts = ["red fox jumps very high", "high red very fox jumps", "new"]
    texts = dict(enumerate(eval_texts + EDGE_CASE_TEXTS))

    model = language_model.train_language_model(
        make_documents(spark, with_edge_case_rows(train_texts)), SMALL_MODEL_SETTINGS
    )
    scored = rows(model.score(make_documents(spark, with_edge_case_rows(texts))))

    assert [row[:4] for row in scored] == list(
        reference_unigram_scores(train_texts.values(), texts)
    )
    assert scored[0][4] > scored[0][3] == pytest.approx(scored[1][3])
    assert scored[0][4] > scored[1][4] + 3
    assert all(-math.inf < score < 0 for *_, score in scored)


def test_model_trained_on_empty_corpus_scores_uniformly(spark):
    model = language_model.train_language_model(
        make_documents(spark, []), SMALL_MODEL_SETTINGS
    )
    uniform_score = pytest.approx(-2 * math.log10(SMALL_MODEL_SETTINGS.outputs))
    assert rows(model.score(make_documents(spark, [(1, "word")]))) == [
        (1, 2, 0, 0, uniform_score)
    ]
    assert rows(model.score(make_documents(spark, []))) == []


def test_output_probabilities_sum_to_one_and_are_independent_of_other_texts():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=SMALL_MODEL_SETTINGS.parameters).astype(np.float32)
    model = MaxentModel(
        weights, rng.uniform(1, 9, SMALL_MODEL_SETTINGS.outputs), SMALL_MODEL_SETTINGS
    )
    outputs = np.array([[3, 5, last] for last in range(SMALL_MODEL_SETTINGS.outputs)])
    texts = tokenize(pa.array(["a b"] * len(outputs)))

    probabilities = 10 ** model.log10_chances(texts, outputs.ravel())

    assert probabilities[2::3].sum() == pytest.approx(1)
    assert probabilities[::3] == pytest.approx(probabilities[0])
