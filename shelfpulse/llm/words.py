"""Split Arrow text columns into words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfpulse.llm.arrays import slice_by_weight, lengths_to_offsets

# Bytes of text a task processes at a time, which bounds memory use regardless of partition size.
CHUNK_BYTES = 2 << 20
# Per-row overhead, so that empty texts also count toward the chunk size.
_ROW_BYTES = 100

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``terms``."""

    terms: pa.LargeBinaryArray
    codes: np.ndarray
    per_text: np.ndarray

    def term_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term that is stable across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.terms.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.terms)).view(np.int64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of about ``size`` bytes of text, without splitting any text."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch]) if remainder else batch
        row_sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        chunks = [batch[row_slice] for row_slice in slice_by_weight(row_sizes, size)]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating null as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def words_from_offsets(
    content: bytes, offsets: np.ndarray, word_counts: np.ndarray
) -> Words:
    """Dictionary-encode the words between consecutive ``offsets`` in ``content``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split each text on ``separators`` into non-empty words, lowercasing ASCII letters."""
    content, offsets = text_bytes(texts)
    in_word = np.frombuffer(
        content.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return words_from_offsets(
        content.translate(bytes(range(256)).lower(), separators),
        lengths_to_offsets(ends - starts + 1),
        np.diff(np.searchsorted(starts, offsets)),
    )
