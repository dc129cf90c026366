"""Train the maximum-entropy language model on a corpus and score texts with it.

A word's probability is that of its output given the context, times the word's share of the output's
count. Word counts are exact and stay distributed; only the head, a bounded set of the most frequent
words, is broadcast.

Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended, so a null or
empty text has one token. Rows with a null id are dropped, ids are deduplicated, and other columns
are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    length,
    log10,
    log2,
    zeroifnull,
)

from shelfpulse.llm.arrays import lengths_to_offsets, to_list_array
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.maxent import (
    MaxentModel,
    MaxentSettings,
    map_terms_to_outputs,
    tokenize,
)
from shelfpulse.llm.sums import sum_partition_vectors
from shelfpulse.llm.words import iter_text_chunks
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sinks.scratch import materialize_to_parquet

# Additive smoothing gives unseen words a nonzero probability.
SMOOTHING = 0.1
# Limits on the broadcast vocabulary: word count and bytes per word. Other words need a join.
HEAD_WORDS = 1 << 18
_HEAD_WORD_BYTES = 48
_COUNTS_PER_FLUSH = 1_500_000


@dataclass(frozen=True)
class LanguageModel:
    """The distributed ``counts`` of all training words, and the model state sent to every task."""

    counts: DataFrame
    tokens: int
    distinct: int
    head: Broadcast
    output_mass: np.ndarray
    weights: Broadcast
    settings: MaxentSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return token counts and log10 probabilities for each ``doc_id``.

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``score`` comes from
        the full model and ``base_score`` from the smoothed unigram counts alone.
        """
        partial_scores = materialize_to_parquet(
            select_document_texts(docs).mapInArrow(
                partial(
                    _score_batches,
                    self.head,
                    self.output_mass,
                    self.weights,
                    self.settings,
                ),
                "doc_id long, n_tokens long, context double, head double, tail array<binary>",
            )
        )
        tail_words = partial_scores.select("doc_id", explode("tail").alias("word"))
        tail_scores = (
            lookup_join(tail_words, self.counts, ["word"], "left")
            .groupBy("doc_id")
            .agg(
                count_if(col("count").isNull()).alias("unknown"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("of_tail"),
            )
        )
        log_count_sum = col("head") + zeroifnull("of_tail")
        log_total_mass = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        return partial_scores.join(tail_scores, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("unknown")).alias("n_known"),
            (log_count_sum - col("n_tokens") * log_total_mass).alias("base_score"),
            (log_count_sum + col("context")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, settings: MaxentSettings = MaxentSettings()
) -> LanguageModel:
    """Count all words, then fit the weights on all tokens by iterative parameter mixing.

    In each epoch, every task runs SGD on its partition starting from the shared weights, and the
    updates are averaged, weighted by token count (McDonald et al., 2010). The weights therefore
    depend slightly on the partitioning. With an empty corpus, all outputs are equally likely.
    """
    texts = select_document_texts(docs).select("text")
    sc = docs.sparkSession.sparkContext
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    head = sc.broadcast(_get_head_words(counts))
    mass = SMOOTHING + sum_partition_vectors(
        counts, partial(_compute_output_mass, head, settings), settings.outputs
    )
    weights = np.zeros(settings.parameters, np.float32)
    for _ in range(settings.epochs):
        start_weights = sc.broadcast(weights)
        compute_update = partial(
            _compute_weighted_update,
            head,
            mass,
            start_weights,
            settings,
            max(n_tokens, 1),
        )
        weights = weights + sum_partition_vectors(
            texts, compute_update, len(weights), np.float32
        )
        start_weights.destroy()
    return LanguageModel(
        counts, n_tokens, vocab_size, head, mass, sc.broadcast(weights), settings
    )


def _get_head_words(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent short words and their counts, in descending order of count.

    A histogram of the counts is used to filter out the long tail first. Otherwise it would reach
    the single task that merges each partition's top words.
    """
    short_words = counts.filter(length("word") <= _HEAD_WORD_BYTES)
    count_bucket = floor(log2("count"))
    histogram = dict(
        sorted(short_words.groupBy(count_bucket).count().collect(), reverse=True)
    )
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    min_bucket = next(
        (bucket for bucket, n_words in cumulative_counts if n_words >= HEAD_WORDS), 0
    )
    candidates = short_words.filter(count_bucket >= min_bucket)
    head = candidates.orderBy(desc("count"), "word").limit(HEAD_WORDS).toArrow()
    return (
        head["word"].combine_chunks().cast(pa.large_binary()),
        head["count"].to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return sums.to_batches()

    buffer = []
    for chunk in iter_text_chunks(batches):
        tokens = tokenize(chunk["text"])
        counts = {
            "word": tokens.terms.cast(pa.binary()),
            "count": np.bincount(tokens.codes),
        }
        buffer.append(pa.table(counts))
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _compute_output_mass(
    head: Broadcast, settings: MaxentSettings, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    mass = np.zeros(settings.outputs)
    for batch in batches:
        outputs = map_terms_to_outputs(batch["word"], head.value[0], settings)
        mass += np.bincount(
            outputs, batch["count"].to_numpy() + SMOOTHING, settings.outputs
        )
    return mass


def _compute_weighted_update(
    head: Broadcast,
    mass: np.ndarray,
    start: Broadcast,
    settings: MaxentSettings,
    all_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    weights, partition_tokens = start.value.copy(), 0
    model = MaxentModel(weights, mass, settings)
    for chunk in iter_text_chunks(batches):
        tokens = tokenize(chunk["text"])
        model.learn(
            tokens,
            map_terms_to_outputs(tokens.terms, head.value[0], settings)[tokens.codes],
        )
        partition_tokens += len(tokens.codes)
    return (weights - start.value) * (partition_tokens / all_tokens)


def _score_batches(
    head: Broadcast,
    mass: np.ndarray,
    weights: Broadcast,
    settings: MaxentSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores and the tail words whose counts require a join."""
    head_words, head_counts = head.value
    log_counts = np.append(np.log10(head_counts + SMOOTHING), 0)
    model = MaxentModel(weights.value, mass, settings)
    for chunk in iter_text_chunks(batches):
        tokens = tokenize(chunk["text"])
        outputs = map_terms_to_outputs(tokens.terms, head_words, settings)[tokens.codes]
        rank = (
            pc.index_in(tokens.terms, head_words).fill_null(-1).to_numpy()[tokens.codes]
        )
        offsets = lengths_to_offsets(tokens.per_text)[:-1]
        context_scores = model.log10_chances(tokens, outputs) - np.log10(mass)[outputs]
        tail_words = tokens.terms.take(tokens.codes[rank < 0]).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.per_text,
                "context": np.add.reduceat(context_scores, offsets),
                "head": np.add.reduceat(log_counts[rank], offsets),
                "tail": to_list_array(tail_words, np.add.reduceat(rank < 0, offsets)),
            }
        )
