"""Test phrase search and the contamination report against a brute-force scan."""

import re
from hashlib import sha256
from itertools import groupby

import pytest

from shelfpulse.llm.contamination import detect_contamination
from shelfpulse.llm.phrase_index import build_index, find_matches
from shelfpulse.llm.queries import benchmark_contamination
from tests.comparison import column, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_as_dict,
    with_conflicting_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(text, size):
    all_words = words(text)
    starts = range(max(len(all_words) - size + 1, bool(all_words)))
    return {all_words[start : start + size] for start in starts}


def brute_force_report(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in word_ngrams(text, 13):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    report = []
    for doc_id, text in sorted(texts.items()):
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - size + 1):
                if ids := item_ids_by_ngram.get(doc_words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            doc_words
        )
        report.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    return report


def covered_spans(doc_words, phrases, slop):
    def is_subsequence(phrase, start, end):
        remaining = iter(doc_words[start:end])
        return all(word in remaining for word in phrase)

    covered = {
        position
        for phrase in phrases
        for start in range(len(doc_words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(doc_words)) + 1)
        if is_subsequence(phrase, start, end)
        and not (
            is_subsequence(phrase, start + 1, end)
            or is_subsequence(phrase, start, end - 1)
        )
        for position in range(start, end)
    }
    for _, run in groupby(enumerate(sorted(covered)), lambda pair: pair[1] - pair[0]):
        positions = [position for _, position in run]
        yield positions[0], positions[-1] + 1


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    texts = read_as_dict(medium_dir, "documents", "doc_id", "text")
    expected = brute_force_report(
        texts, read_as_dict(medium_dir, "benchmark", "item_id", "text").items()
    )
    assert rows(benchmark_contamination(spark, medium_dir)) == expected
    assert any(row[-1] for row in expected)


def test_edge_case_documents_and_items_match_brute_force(
    spark, tables, large_table_plans
):
    passage = generate_text(1, 30).split()
    items = [
        *enumerate(EDGE_CASE_TEXTS[:7], 100),
        *[(9, " ".join(passage))] * 2,
        (9, "another text under one id"),
        (10, " ".join(passage[5:25])),
        (11, "again " * 14),
        (None, "nobody's item"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(passage).upper(),
        " ".join(passage[:7]),
        " ".join(passage[7:19]),
        *[
            f"{' '.join(passage[:13])} {generate_text(2, filler_words)}"
            for filler_words in (247, 248)
        ],
        "Nobody's item, and another text under one id",
    ]
    texts = dict(enumerate(texts))
    benchmark_df = with_conflicting_columns(tables.of(ITEM_SCHEMA, *items))
    report_df = detect_contamination(
        make_documents(spark, with_edge_case_rows(texts), 1), benchmark_df
    )
    assert rows(report_df) == brute_force_report(texts, items)
    near_threshold_df = report_df.filter("doc_id IN (12, 13)").sort("doc_id")
    assert column(near_threshold_df, "contaminated") == [True, False]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_do_not_depend_on_segments(
    spark, tables, output, slop
):
    texts = {i: generate_text(i, i % 30, vocabulary=5) for i in range(90)}
    items = [(i, generate_text(-i, 1 + i % 6, vocabulary=6)) for i in range(100, 112)]
    index = build_index(
        make_documents(spark, texts.items()), output, segment_bytes=1500
    )

    matches_df = find_matches(
        index, tables.of(ITEM_SCHEMA, *items), window=4, slop=slop, block_bytes=70
    )

    assert rows(matches_df) == [
        (doc_id, item_id, *span)
        for doc_id, text in texts.items()
        for item_id, item_text in items
        for span in covered_spans(words(text), word_ngrams(item_text, 4), slop)
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [({}, [(1, "word")]), ({1: "word"}, []), ({1: None}, [(1, "?"), (2, "a")])],
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, tables, texts, items):
    report_df = detect_contamination(
        make_documents(spark, texts.items()), tables.of(ITEM_SCHEMA, *items)
    )
    assert rows(report_df) == brute_force_report(texts, items)
