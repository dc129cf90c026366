"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

A small set of frequent words makes up most of a corpus. Each worker therefore splits its texts at
boundaries that the tokenizer never merges across and encodes each distinct fragment once. This
produces the same token ids as encoding the full texts, several times faster.
"""

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfpulse.llm.arrays import from_list_array, lengths_to_offsets
from shelfpulse.llm.words import Words, words_from_offsets, text_bytes, iter_text_chunks

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 256

# Pre-tokenizers known to place a word boundary wherever ``_split_fragments`` splits.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel"},
]
# Normalizers whose effects do not cross those boundaries.
_LOCAL_NORMALISERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer and its end-of-document token id."""

    per_worker: Broadcast
    end_id: int

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield row chunks with their token ids and per-text token counts. Runs on executors.

        ``end_id`` is the only special token added. A null text is treated as empty and yields only
        that token.
        """
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        worker_state = self.per_worker.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        for chunk in iter_text_chunks(batches):
            ids, offsets = worker_state["encoder"].encode(chunk["text"])
            yield chunk, np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


def load_vocabulary(
    spark: SparkSession, file_name: str, end_id: int, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load and broadcast a vocabulary file from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file only needs to exist on the driver.
    """
    definition = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name
    ).read_text(encoding="utf-8")
    return Vocabulary(spark.sparkContext.broadcast({"definition": definition}), end_id)


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _respects_word_boundaries(self._tokenizer)
        self._known = self._encoded(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        fragments = _split_fragments(texts, self._may_cut)
        ids, lengths = from_list_array(
            self._ids_of(fragments.terms).take(fragments.codes)
        )
        return (
            ids.astype(TOKEN_DTYPE, copy=False),
            lengths_to_offsets(lengths)[lengths_to_offsets(fragments.per_text)],
        )

    def _ids_of(self, terms: pa.Array) -> pa.ListArray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache: fragments seen first tend to be the most frequent.
            self._known = self._known[: len(self._known) // 2]
        term_indices = pc.index_in(self._known["fragment"], terms)
        hit_indices = term_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(term_indices.is_valid())
        miss_indices = np.delete(np.arange(len(terms)), hit_indices)
        new_entries = self._encoded(terms.take(miss_indices))
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encoded(self, fragments: pa.Array) -> pa.Table:
        texts = (
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        )
        ids, offsets = array("I"), [0]
        for batch in batched(texts, _FRAGMENTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(offsets, np.asarray(ids))
        return pa.table({"fragment": fragments, "ids": id_lists})


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether texts can safely be split into fragments instead of being encoded whole."""
    normalizers = _steps(tokenizer.normalizer, "normalizers")
    pre_tokenizers = _steps(tokenizer.pre_tokenizer, "pretokenizers")

    def matches_pre_tokenizers(expected_steps: list[dict]) -> bool:
        return len(pre_tokenizers) == len(expected_steps) and all(
            expected.items() <= step.items()
            for expected, step in zip(expected_steps, pre_tokenizers)
        )

    if matches_pre_tokenizers(_WORD_PRE_TOKENIZERS):
        return all(
            step in [*_LOCAL_NORMALISERS, _COLLAPSE_WHITESPACE] for step in normalizers
        )
    return matches_pre_tokenizers([_BYTE_LEVEL_PRE_TOKENIZER]) and all(
        step in _LOCAL_NORMALISERS for step in normalizers
    )


def _steps(component: object, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    settings = json.loads(component.__getstate__())
    return settings.get(sequence_key, [settings])


def _split_fragments(texts: pa.Array, can_split: bool) -> Words:
    """Split after a word, before a word's leading space, and before sentence punctuation."""
    content, offsets = text_bytes(texts)

    def is_one_of(characters: str) -> np.ndarray:
        table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(content.translate(table), bool)

    is_boundary = np.zeros(len(content) + 1, bool)
    if can_split:
        is_letter = is_one_of(string.ascii_letters)
        is_visible = is_one_of(
            string.ascii_letters + string.digits + string.punctuation
        )
        is_boundary[:-2] = is_one_of(" ")[:-1] & is_letter[1:]
        # Do not treat one text's trailing space as the leading space of the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= (
            is_visible[:-1] & is_one_of(" \n")[1:]
            | is_letter[:-1] & is_one_of(".,;:!?")[1:]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return words_from_offsets(
        content, boundaries, np.diff(np.searchsorted(boundaries, offsets))
    )
