"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. Each segment numbers the words of its documents consecutively
and stores each term's sorted positions, delta-encoded. A search starts from the postings of a
phrase's rarest term in the segment, shifts them to candidate phrase starts, and intersects them
with the shifted postings of the remaining terms in order of increasing frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, octet_length

from shelfpulse.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    single_row_batch,
    row_indices,
    concat_ranges,
)
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.segments import Segment, search_segments, write_segments
from shelfpulse.llm.words import NOT_ALPHANUMERIC, split_words, iter_text_chunks

WINDOW_WORDS = 13
SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 2 << 20

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_words array<long>,"
    " terms array<binary>, frequencies array<int>, gaps array<int>"
)
_CANDIDATES_PER_BATCH = 500_000
# Postings are encoded as ``term * _TERM_STRIDE + position`` so they all sort in a single array.
_TERM_STRIDE = 1 << 34
_NO_WORD = -1


def build_index(
    docs: DataFrame, output_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every document, write the index to a new directory and return it.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
    A null text has no words. Rows with a null id are dropped, documents are deduplicated by id,
    and other columns are ignored.
    """
    segments = select_document_texts(docs).mapInArrow(
        partial(_build_inverted_segments, segment_bytes), _SEGMENT_SCHEMA
    )
    return write_segments(segments, output_dir)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each indexed ``doc_id`` and its ``n_words`` without reading any postings."""
    return index.select(
        inline(arrays_zip("doc_ids", "doc_words")).alias("doc_id", "n_words")
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find where any ``window`` consecutive words of an item's text occur in the indexed documents.

    Returns ``doc_id``, ``item_id`` and the matched word span [``start``, ``end``). Overlapping or
    adjacent spans of the same item are merged. An item shorter than ``window`` is a single phrase,
    and an item with no words matches nothing. ``slop`` is the total number of extra words allowed
    between the words of a phrase; every minimal span within that limit is a match. Items are
    deduplicated; different texts with the same id, or a null id, are searched separately.
    """
    distinct_items = items.select("item_id", col("text").cast("string")).distinct()
    item_type = distinct_items.schema["item_id"].dataType.simpleString()
    return search_segments(
        index,
        distinct_items.filter(col("text") != ""),
        octet_length("text"),
        block_bytes,
        partial(_search_phrases, window, slop),
        f"doc_id long, item_id {item_type}, start long, end long",
    )


def _build_inverted_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, size=segment_bytes):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        postings = words.codes.astype(np.int64) * _TERM_STRIDE + np.arange(
            len(words.codes)
        )
        positions = np.sort(postings) % _TERM_STRIDE
        yield single_row_batch(
            doc_ids=chunk["doc_id"],
            doc_words=words.per_text,
            terms=words.terms.cast(pa.binary()),
            frequencies=np.bincount(words.codes).astype(np.int32),
            gaps=np.diff(positions, prepend=0).astype(np.int32),
        )


@dataclass(frozen=True)
class _Phrases:
    """Word n-grams of a block of items, each a row of term codes padded with ``_NO_WORD``."""

    terms: pa.Array
    codes: np.ndarray
    item_rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "_Phrases":
        words = split_words(texts, NOT_ALPHANUMERIC)
        phrase_counts = np.maximum(words.per_text - window + 1, words.per_text > 0)
        item_rows = row_indices(phrase_counts)
        positions = concat_ranges(
            lengths_to_offsets(words.per_text)[:-1], phrase_counts
        )[:, None] + np.arange(window)
        has_word = np.arange(window) < words.per_text[item_rows, None]
        codes = np.where(
            has_word, words.codes[np.where(has_word, positions, 0)], _NO_WORD
        )
        return cls(words.terms, codes, item_rows)


class _Postings:
    """The posting lists of one segment, decoded for searching."""

    def __init__(self, segment: Segment):
        self.terms = segment["terms"].cast(pa.large_binary())
        self.doc_offsets = lengths_to_offsets(segment["doc_words"].to_numpy())
        self._frequencies = segment["frequencies"].to_numpy()
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._positions = np.cumsum(segment["gaps"].to_numpy(), dtype=np.int64)
        postings = row_indices(self._frequencies) * _TERM_STRIDE + self._positions
        end_sentinel = (len(self.terms) + 1) * _TERM_STRIDE
        self._postings = np.concatenate([[-2 * _TERM_STRIDE], postings, [end_sentinel]])

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, "right") - 1

    def occurrences(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as (row in ``phrases``, first position, last position)."""
        lengths = (phrases != _NO_WORD).sum(axis=1)
        frequencies = np.append(self._frequencies, np.iinfo(np.int32).max)[phrases]
        frequency_order = np.argsort(frequencies, axis=1)
        candidate_counts = frequencies.min(axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slice_by_weight(candidate_counts, _CANDIDATES_PER_BATCH):
            row = batch.start + row_indices(candidate_counts[batch])
            anchor = self._positions[
                concat_ranges(
                    self._list_starts[rarest_terms[batch]], candidate_counts[batch]
                )
            ]
            start = anchor - frequency_order[row, 0]
            for step in range(1, phrases.shape[1]):
                offset = frequency_order[row, step]
                term = phrases[row, offset]
                expected = start + offset
                within_slop = (term == _NO_WORD) | (
                    self._next(term, expected - slop) <= expected + slop
                )
                row, start = row[within_slop], start[within_slop]
            last = start + lengths[row] - 1
            if slop:
                start, last = self._shortest(
                    phrases[row], frequency_order[row, 0], start
                )
            is_valid = (start >= 0) & (last < self.doc_offsets[-1])
            is_valid &= last - start < lengths[row] + slop
            is_valid &= self.document_of(start) == self.document_of(last)
            yield np.stack([row, start, last])[:, is_valid]

    def _shortest(
        self, phrases: np.ndarray, anchor_offset: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last positions of each minimal matching span.

        Scans from the anchor to the earliest end, back to the latest start, then forward again.
        """
        first = self._walk_on(phrases, anchor_offset, start + anchor_offset) + 1
        for terms in phrases.T[::-1]:
            first = np.where(terms == _NO_WORD, first, self._previous(terms, first - 1))
        return first, self._walk_on(phrases, 0, first)

    def _walk_on(
        self, phrases: np.ndarray, after_offset: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        for offset, terms in enumerate(phrases.T):
            positions = np.where(
                (terms != _NO_WORD) & (offset > after_offset),
                self._next(terms, positions + 1),
                positions,
            )
        return positions

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or the segment's end."""
        base = terms * _TERM_STRIDE
        next_positions = (
            self._postings[np.searchsorted(self._postings, base + positions)] - base
        )
        return np.minimum(next_positions, self.doc_offsets[-1])

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or -1."""
        base = terms * _TERM_STRIDE
        prev_postings = self._postings[
            np.searchsorted(self._postings, base + positions, "right") - 1
        ]
        return np.maximum(prev_postings - base, -1)


def _search_phrases(
    window: int, slop: int, items: pa.Table, segments: Iterator[Segment]
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases.of(items["text"].combine_chunks(), window)
    item_ids = items["item_id"].combine_chunks()
    missing_code = _NO_WORD - 1
    for segment in segments:
        postings = _Postings(segment)
        segment_codes = (
            pc.index_in(phrases.terms, postings.terms)
            .fill_null(missing_code)
            .to_numpy()
        )
        phrase_codes = np.append(segment_codes.astype(np.int64), _NO_WORD)[
            phrases.codes
        ]
        has_all_terms = (phrase_codes != missing_code).all(axis=1)
        item_rows = phrases.item_rows[has_all_terms]
        spans = [
            _merge_spans(item_rows[row], postings.document_of(first), first, last + 1)
            for row, first, last in postings.occurrences(
                phrase_codes[has_all_terms], slop
            )
        ]
        if spans:
            item_idx, doc_idx, start, end = _merge_spans(*np.concatenate(spans, axis=1))
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].take(doc_idx),
                    "item_id": item_ids.take(item_idx),
                    "start": start - postings.doc_offsets[doc_idx],
                    "end": end - postings.doc_offsets[doc_idx],
                }
            )


def _merge_spans(
    item_idx: np.ndarray, doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent spans for each item and document."""
    order = np.lexsort((start, item_idx))
    item_idx = item_idx[order]
    doc_idx = doc_idx[order]
    start = start[order]
    end = end[order]
    group_offset = item_idx * _TERM_STRIDE + doc_idx
    running_max_end = np.maximum.accumulate(end + group_offset)
    run_starts = np.flatnonzero(
        start + group_offset > np.append(-1, running_max_end)[:-1]
    )
    merged_ends = np.maximum.reduceat(end, run_starts)
    return np.stack(
        [item_idx[run_starts], doc_idx[run_starts], start[run_starts], merged_ends]
    )
