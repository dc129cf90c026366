"""A maximum-entropy next-word model with feature hashing, operating on batches of tokens.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models" (2011). One softmax predicts a
class and a second predicts an output within it. Each context feature is hashed to a weight row for
the first, and together with the class to a row for the second, so a token touches only a few rows.

The most frequent words have dedicated outputs. Rarer words are bucketed by a hash of their suffix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from shelfpulse.llm.words import Words, split_words, text_bytes

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""

_SUFFIX_BYTES = 3
# Each template lists the distances to the preceding tokens whose outputs it combines: a bigram, a
# trigram and a skip-bigram. The previous word itself is an additional feature.
_FEATURE_TEMPLATES = [(1,), (1, 2), (2,)]
_BATCH_TOKENS = 2048
# Initial update count for each weight row, which limits the effect of a single observation.
_PRIOR_UPDATES = 200


@dataclass(frozen=True)
class MaxentSettings:
    """Hyperparameters: ``classes * class_size`` outputs and ``2 ** hash_bits`` rows per softmax."""

    classes: int = 24
    class_size: int = 24
    hash_bits: int = 16
    learning_rate: float = 1.5
    epochs: int = 1

    def __post_init__(self):
        if self.classes % 2 or self.class_size % 2:
            raise ValueError("the number of classes and their size must be even")

    @property
    def outputs(self) -> int:
        return self.classes * self.class_size

    @property
    def own_outputs(self) -> int:
        return self.outputs // 2

    @property
    def parameters(self) -> int:
        return (self.classes + self.class_size) << self.hash_bits


def tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append ``END_TOKEN``."""
    words = split_words(texts)
    return Words(
        pa.concat_arrays([words.terms, pa.array([END_TOKEN], words.terms.type)]),
        np.insert(
            words.codes, lengths_to_offsets(words.per_text)[1:], len(words.terms)
        ),
        words.per_text + 1,
    )


def map_terms_to_outputs(
    terms: pa.Array, head_words: pa.Array, settings: MaxentSettings
) -> np.ndarray:
    """Map each term to its rank if among the top ``head_words``, else to a suffix hash bucket."""
    content, offsets = text_bytes(terms)
    byte_values = np.frombuffer(content + b"\0", np.uint8)
    suffix = np.zeros(len(terms), np.int64)
    for distance in range(1, _SUFFIX_BYTES + 1):
        positions = offsets[1:] - distance
        suffix = (
            suffix << 8
            | byte_values[np.where(positions >= offsets[:-1], positions, -1)]
        )
    n_dedicated = settings.own_outputs
    rank = (
        pc.index_in(terms, head_words[:n_dedicated].cast(terms.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        rank >= 0, rank, n_dedicated + mix64(suffix) % (settings.outputs - n_dedicated)
    )


class MaxentModel:
    """A two-level softmax model. With zero weights, probability is proportional to output mass."""

    def __init__(
        self, weights: np.ndarray, output_mass: np.ndarray, settings: MaxentSettings
    ):
        mass = output_mass.reshape(settings.class_size, settings.classes).T
        class_weights, member_weights = np.split(
            weights, [settings.classes << settings.hash_bits]
        )
        self._settings = settings
        self._by_class = _Softmax(class_weights, mass.sum(axis=1)[None, :], settings)
        self._in_class = _Softmax(member_weights, mass, settings)

    def log10_chances(self, tokens: Words, outputs: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's output given the preceding tokens."""
        features = _hash_context_features(tokens, outputs)
        member_ids, class_ids = np.divmod(outputs, self._settings.classes)
        log_probs = np.empty(len(outputs))
        for start in range(0, len(outputs), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            class_log_probs = self._by_class.log_chances(
                features[:, batch], 0, class_ids[batch]
            )
            member_log_probs = self._in_class.log_chances(
                features[:, batch], class_ids[batch], member_ids[batch]
            )
            log_probs[batch] = class_log_probs + member_log_probs
        return log_probs / np.log(10)

    def learn(self, tokens: Words, outputs: np.ndarray) -> None:
        """Run one pass of mini-batch SGD over the shuffled tokens, updating weights in place."""
        order = np.random.default_rng(0).permutation(len(outputs))
        features = _hash_context_features(tokens, outputs).take(order, axis=1)
        member_ids, class_ids = np.divmod(outputs[order], self._settings.classes)
        for start in range(0, len(outputs), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            self._by_class.step(features[:, batch], 0, class_ids[batch])
            self._in_class.step(features[:, batch], class_ids[batch], member_ids[batch])


class _Softmax:
    """One model level: a softmax within a group, using the group's bias and hashed weight rows."""

    def __init__(self, weights: np.ndarray, mass: np.ndarray, settings: MaxentSettings):
        self._weights = weights.reshape(-1, mass.shape[1])
        self._bias = np.log(mass / mass.sum(axis=1, keepdims=True)).astype(
            np.float32, order="C"
        )
        self._group_hashes = mix64(np.arange(len(mass)))
        self._updates = np.full(len(self._weights), float(_PRIOR_UPDATES))
        self._learning_rate = settings.learning_rate

    def log_chances(
        self, features: np.ndarray, group: np.ndarray | int, targets: np.ndarray
    ) -> np.ndarray:
        exp_logits, totals = self._odds(self._rows(features, group), group)
        return np.log(exp_logits[np.arange(len(targets)), targets] / totals)

    def step(
        self, features: np.ndarray, group: np.ndarray | int, targets: np.ndarray
    ) -> None:
        rows = self._rows(features, group)
        gradient, totals = self._odds(rows, group)
        gradient *= (-1 / totals)[:, None]
        gradient[np.arange(len(targets)), targets] += 1
        # Decay each row's learning rate by update count; its rates in one batch sum to at most 1.
        counts_before = self._updates[rows]
        np.add.at(self._updates, rows.reshape(-1), 1.0)
        counts_after = self._updates[rows]
        rates = np.minimum(
            self._learning_rate / np.sqrt(counts_after),
            1 / (counts_after - counts_before),
        )
        # View the weights as complex numbers so the expensive scatter-add updates two at a time.
        pairs = self._weights.view(np.complex64)
        columns = np.tile(np.arange(pairs.shape[1]), len(targets))
        for row, rate in zip(rows, rates.astype(np.float32)):
            flat_indices = np.repeat(row * pairs.shape[1], pairs.shape[1]) + columns
            delta = (gradient * rate[:, None]).view(np.complex64)
            np.add.at(pairs.reshape(-1), flat_indices, delta.reshape(-1))

    def _rows(self, features: np.ndarray, group: np.ndarray | int) -> np.ndarray:
        return (features + self._group_hashes[group]) & (len(self._weights) - 1)

    def _odds(
        self, rows: np.ndarray, group: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self._weights.take(rows[0], axis=0)
        for row in rows[1:]:
            logits += self._weights.take(row, axis=0)
        logits += self._bias.take(group, axis=0)
        exp_logits = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
        return exp_logits, exp_logits @ np.ones(exp_logits.shape[1], np.float32)


def _hash_context_features(tokens: Words, outputs: np.ndarray) -> np.ndarray:
    """Hash each token's context, one row per feature. Contexts never cross text boundaries."""
    positions = concat_ranges(0, tokens.per_text)

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        return np.where(positions >= distance, np.roll(values, distance) + 1, 0)

    features = [lag(tokens.term_hashes()[tokens.codes], 1)]
    for key, distances in enumerate(_FEATURE_TEMPLATES):
        for distance in distances:
            key = key << 24 | lag(outputs, distance)
        features.append(mix64(key))
    return np.stack(features)
