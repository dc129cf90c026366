"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A
bidirectional LSTM runs over all text blocks of a page, so each is classified in full-page context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    sort_array,
    xxhash64,
)

from shelfpulse.llm import bilstm
from shelfpulse.llm.arrays import lengths_to_offsets, concat_ranges
from shelfpulse.llm.block_features import extract_block_features
from shelfpulse.llm.block_labels import (
    LabelledPage,
    generate_synthetic_page,
    labelled_by_markup,
)
from shelfpulse.llm.html_blocks import parse_blocks
from shelfpulse.llm.words import iter_text_chunks

_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings for the block labeller.

    Training samples up to ``sample_pages`` pages of at most ``sample_page_bytes`` each, and
    generates ``layouts`` synthetic pages from their text. These limits do not apply to extraction.
    """

    sample_pages: int = 400
    sample_page_bytes: int = 250_000
    layouts: int = 1500
    hidden: int = 32
    steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main content or boilerplate."""

    weights: bilstm.Weights

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        """Return the text of each page's main content blocks, separated by blank lines."""
        page_blocks = [parse_blocks(html) for html in pages]
        lengths = np.array([len(blocks) for blocks in page_blocks], np.int64)
        is_main = (
            bilstm.logits(self.weights, extract_block_features(page_blocks), lengths)
            > 0
        )
        return [
            "\n\n".join(block.text for block in compress(page, labels))
            for page, labels in zip(
                page_blocks, np.split(is_main, lengths_to_offsets(lengths)[1:-1])
            )
        ]

    def main_text(self, html: Column) -> Column:
        """Apply ``main_texts`` to a column. Invalid UTF-8 bytes become replacement characters."""

        def extract_batch(pages: pa.Array) -> pa.Array:
            texts = []
            for chunk in iter_text_chunks([pa.record_batch({"html": pages})], "html"):
                texts += self.main_texts(_decode_pages(chunk["html"]))
            return pa.array(texts, pa.string())

        # Mark the UDF nondeterministic so Spark never copies it into a filter and runs it twice.
        return arrow_udf(extract_batch, "string").asNondeterministic()(
            html.cast("binary")
        )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length ``n_chars``, without a shuffle.

    The text is empty for null pages and pages with no main content. Duplicate rows and other
    columns are preserved, but existing ``text`` or ``n_chars`` columns are overwritten.
    """
    extracted = pages.withColumn("text", labeller.main_text(col("html"))).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def train_block_labeller(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> BlockLabeller:
    """Train a labeller on a bounded sample of unlabelled pages, selected by a hash of their HTML.

    Training runs in the task that holds the sample; only the weights are collected to the driver.
    """

    def fit_weights(samples: pa.Array) -> pa.Array:
        examples = _build_training_examples(_decode_pages(samples[0].values), settings)
        np.savez(buffer := BytesIO(), **fit_block_labeller(examples, settings).weights)
        return pa.array([buffer.getvalue()])

    sample = sample_pages(pages, settings).agg(
        sort_array(collect_list("html")).alias("pages")
    )
    serialized_weights = sample.select(
        arrow_udf(fit_weights, "binary")("pages")
    ).first()[0]
    return BlockLabeller(dict(np.load(BytesIO(serialized_weights))))


def sample_pages(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> DataFrame:
    """Return the ``html``, as binary, of the distinct pages with the smallest hashes.

    The cutoff is computed first from the hashes alone, so duplicates cannot displace other pages
    and no task receives a full sample from every partition.
    """
    html = col("html").cast("binary")
    eligible = pages.filter(length(html).between(1, settings.sample_page_bytes))
    hashed = eligible.select(html.alias("html"), xxhash64(html).alias("lot"))
    min_hashes = (
        hashed.select("lot").distinct().orderBy("lot").limit(settings.sample_pages)
    )
    return (
        hashed.filter(col("lot") <= min_hashes.agg(F.max("lot")).first()[0])
        .select("html")
        .distinct()
    )


def fit_block_labeller(
    examples: Sequence[LabelledPage], settings: LabellerSettings = LabellerSettings()
) -> BlockLabeller:
    """Fit a labeller on pages with manually or automatically labelled blocks."""
    features = extract_block_features([blocks for blocks, _ in examples])
    labels = np.concatenate([labels for _, labels in examples]).astype(np.float32)
    lengths = np.array([len(blocks) for blocks, _ in examples])
    if len(labels) != len(features):
        raise ValueError("every block needs exactly one label")
    rng = np.random.default_rng(settings.seed)
    offsets = lengths_to_offsets(lengths)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            page_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
            block_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
            yield features[block_indices], lengths[page_indices], labels[block_indices]

    initial_weights = bilstm.init_weights(
        features.shape[1], settings.hidden, settings.seed
    )
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, settings.steps, endpoint=False
    ).tolist()
    return BlockLabeller(
        bilstm.train_weights(initial_weights, iter_batches(), learning_rates)
    )


def _build_training_examples(
    pages: Sequence[str], settings: LabellerSettings
) -> list[LabelledPage]:
    parsed = [parse_blocks(html) for html in pages]
    labelled = list(filter(None, map(labelled_by_markup, parsed)))
    texts = [
        block.text for blocks, labels in labelled for block in compress(blocks, labels)
    ]
    texts = texts or [
        block.text for page in parsed for block in page if block.link_share < 0.5
    ]
    rng = Random(settings.seed)
    return labelled + [
        generate_synthetic_page(texts, rng) for _ in range(settings.layouts)
    ]


def _decode_pages(pages: pa.Array) -> list[str]:
    return [(page or b"").decode(errors="replace") for page in pages.to_pylist()]
