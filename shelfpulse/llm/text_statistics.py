"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.arrays import row_indices, find_runs
from shelfpulse.llm.words import Words, split_words, text_bytes

# ASCII character classes, each measured as a fraction of the text. Non-ASCII letters count as lower
# case, so scripts missing from the labelled data are not mistaken for low-quality text.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}

STATISTICS = [
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for null or empty text."""
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    text_idx = row_indices(words.per_text)
    lengths = pc.binary_length(words.terms).to_numpy()[words.codes]
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    distinct_counts, top_word_counts = _lexical_diversity(words)

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(words.per_text, 1)

    return np.column_stack(
        [
            _character_ratios(texts),
            np.log1p(words.per_text),
            np.log1p(divide_by_word_count(np.bincount(text_idx, lengths, len(texts)))),
            divide_by_word_count(
                np.bincount(text_idx[lengths <= 3], minlength=len(texts))
            ),
            divide_by_word_count(distinct_counts),
            divide_by_word_count(np.maximum(top_word_counts - 1, 0)),
            divide_by_word_count(
                np.bincount(text_idx[1:][repeats_previous], minlength=len(texts))
            ),
            (lines.per_text - _lexical_diversity(lines)[0])
            / np.maximum(lines.per_text, 1),
        ]
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    content, offsets = text_bytes(texts)
    class_by_char = {
        c: class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
        for c in chars
    }
    lookup_table = bytes(class_by_char.get(chr(code), 0) for code in range(256))
    class_ids = np.frombuffer(content.translate(lookup_table), np.uint8)
    n_classes = len(_CHARACTER_CLASSES) + 1
    text_lengths = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(texts)) * n_classes, text_lengths) + class_ids
    counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, 1:] / np.maximum(text_lengths, 1)[:, None]


def _lexical_diversity(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    pairs = np.sort(row_indices(words.per_text) << 32 | words.codes)
    run_starts, counts = find_runs(pairs)
    text_idx = pairs[run_starts] >> 32
    top_word_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(top_word_counts, text_idx, counts)
    return np.bincount(text_idx, minlength=len(words.per_text)), top_word_counts
