"""Tests for encoding, token files and packing against whole-text tokenization and naive best fit."""

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from shelfpulse.llm import packing, queries, token_files
from shelfpulse.llm.tokenizing import TOKEN_DTYPE, Vocabulary, _Encoder, load_vocabulary
from tests.comparison import column, get_physical_plan, rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    read_as_dict,
    with_edge_case_rows,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 .,!'s1aZéΣ̸́<😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def reference_token_ids(name: str, texts: dict, eos_id: int) -> dict[int, list[int]]:
    encode = load_tokenizer(name).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in sorted(texts.items())
    }


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, TOKEN_DTYPE))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_fragment_encoding_matches_whole_text_encoding(name):
    tokenizer = load_tokenizer(name)
    encoder = _Encoder(tokenizer.to_str())
    assert encoder._may_cut

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_context_dependent_tokenizer_falls_back_to_whole_texts():
    tokenizer = load_tokenizer(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    vocabulary = Vocabulary(
        SimpleNamespace(value={"definition": tokenizer.to_str()}), 0
    )
    ((_, ids, _),) = vocabulary.encode([pa.record_batch({"text": ["a, b.\nc"]})])
    assert ids.tolist() == [*tokenizer.encode("a, b.\nc").ids, 0]


def test_sample_corpus_manifest_matches_reference(spark, small_dir):
    ids = reference_token_ids(
        BYTES, read_as_dict(small_dir, "documents", "doc_id", "text"), 2
    )
    token_counts = list(map(len, ids.values()))
    expected = zip(
        ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(checksum, ids.values()),
    )
    assert rows(queries.token_file_export(spark, small_dir)) == list(expected)


def test_pyarrow_reads_all_token_ids_in_document_order(
    spark, output, large_table_plans
):
    texts = {
        (index * 37) % 101 - 50: text for index, text in enumerate(EDGE_CASE_TEXTS * 3)
    }
    docs = make_documents(spark, with_edge_case_rows(texts))
    token_files.write_token_files(docs, load_vocabulary(spark, BYTES, 2), output)

    files = sorted(Path(output).glob("*.orc"))
    written = [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert written == list(reference_token_ids(BYTES, texts, 2).items())


def test_doc_id_lookup_prunes_row_groups(spark, output):
    docs = spark.range(0, 120_000, 2).selectExpr(
        "id AS doc_id", "string(id % 977) AS text"
    )
    layout = token_files.OrcLayout(stripe_bytes=16_000)
    token_files.write_token_files(
        docs, load_vocabulary(spark, BYTES, 2), output, layout
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup = token_files.read_token_files(spark, output, [doc_id])
        assert f"EqualTo(doc_id,{doc_id})" in get_physical_plan(lookup)
        match_count = len(lookup.collect())
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return match_count, scan.metrics().apply("numOutputRows").value()

    assert max(orc.ORCFile(file).nstripes for file in Path(output).glob("*.orc")) > 1
    assert count_matched_and_scanned_rows(30_500) == (1, 1000)
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(30_501) == (0, 0)


def test_empty_input_produces_empty_manifest_and_no_pieces(spark, output):
    empty_df = make_documents(spark, [])
    vocabulary = load_vocabulary(spark, BYTES, 2)
    token_files.write_token_files(empty_df, vocabulary, output)
    assert (
        rows(
            token_files.build_token_manifest(
                token_files.read_token_files(spark, output)
            )
        )
        == []
    )
    assert (
        rows(packing.pack_pieces(packing.split_documents(empty_df, vocabulary))) == []
    )


def best_fit_decreasing(lengths, capacity):
    free_per_bin = []
    for length in sorted(lengths, reverse=True):
        free = min((free for free in free_per_bin if free >= length), default=capacity)
        if free < capacity:
            free_per_bin.remove(free)
        free_per_bin.append(free - length)
    return sorted(capacity - free for free in free_per_bin)


def validated_sequence_lengths(placements):
    """Assert that each sequence is contiguous from offset 0 and return the sorted lengths."""
    sequence_lengths = []
    for _, pieces in groupby(sorted(placements), lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        sequence_lengths.append(sum(lengths))
    return sorted(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in packing.plan_slots(histogram, 24)
        for rank in range(slots.end_rank - slots.first_rank)
        for sequence_index, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validated_sequence_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    assert len(packing.plan_slots(histogram, 4096)) < 4 * 4096 * 13
    with pytest.raises(ValueError, match="from 1 to 4096"):
        packing.plan_slots({4097: 1}, 4096)


def test_splits_and_packs_sample_corpus_without_token_loss(spark, small_dir):
    ids = reference_token_ids(
        WORDS, read_as_dict(small_dir, "documents", "doc_id", "text"), 1
    )
    expected = [
        (doc_id, start // 4096, start, len(piece), checksum(piece))
        for doc_id, tokens in ids.items()
        for start in range(0, len(tokens), 4096)
        for piece in [tokens[start : start + 4096]]
    ]
    packed = rows(queries.sequence_packing(spark, small_dir))
    assert [row[:5] for row in packed] == expected
    expected_lengths = best_fit_decreasing([row[3] for row in expected], 4096)
    assert (
        validated_sequence_lengths((row[5], row[6], row[3]) for row in packed)
        == expected_lengths
    )


def test_packing_round_trips_edge_case_texts_and_skewed_lengths(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *["same length"] * 1500])
    )
    vocabulary = load_vocabulary(spark, WORDS, 1)
    pieces = packing.split_documents(
        make_documents(spark, with_edge_case_rows(texts)), vocabulary, 64
    )
    passthrough_cols = {
        name: pieces.piece for name in CONFLICTING_COLUMNS if name not in pieces.columns
    }
    packed = packing.pack_pieces(
        pieces.withColumns(passthrough_cols | {"offset": pieces.piece}), 64
    )

    sequences = dict(
        rows(packing.assemble_sequences(packed).select("sequence_id", "ids"))
    )
    actual = {doc_id: [] for doc_id in texts}
    for doc_id, _, sequence_id, offset, length in rows(
        packed.select("doc_id", "piece", "sequence_id", "offset", "length")
    ):
        actual[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_DTYPE)[
            offset : offset + length
        ].tolist()
    assert actual == reference_token_ids(WORDS, texts, 1)
    assert max(map(len, sequences.values())) == 64 * TOKEN_DTYPE.itemsize
    assert set(CONFLICTING_COLUMNS) <= set(packed.columns)
    assert sorted(column(packed.filter("doc_id IN (9, 10)"), "length")) == [1, 64, 64]
