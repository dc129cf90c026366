"""Per-leaf features for the HTML block classifier: tag path, structure and hashed words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfpulse.llm.arrays import row_indices, concat_ranges
from shelfpulse.llm.html_blocks import BLOCK_TAGS, BOILERPLATE_MASK, ROLES, Block
from shelfpulse.llm.words import NOT_ALPHANUMERIC, split_words

WORD_BUCKETS = 32

# Groups of tags that contain similar kinds of text.
_LEAF_TAG_GROUPS = [
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "td th",
    "blockquote pre figcaption",
]
_LEAF_GROUP_BY_TAG = {
    tag: idx for idx, tags in enumerate(_LEAF_TAG_GROUPS) for tag in tags.split()
}


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block, in order, ending in ``WORD_BUCKETS`` word features."""
    blocks = [block for page in pages for block in page]
    block_counts = np.array([len(page) for page in pages], np.int64)
    features = [
        _tag_path_features(blocks),
        _structural_features(blocks, block_counts),
        _hashed_word_features(blocks),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)


def _tag_path_features(blocks: Sequence[Block]) -> np.ndarray:
    """Encode the tags and roles on each block's path from the DOM root, and its leaf tag group."""
    nodes = [block.holder for block in blocks]
    paths = [
        (node.path_tags, node.path_roles, _LEAF_GROUP_BY_TAG.get(node.tag, -1))
        for node in nodes
    ]
    tags, roles, leaf_group = np.array(paths, np.int64).reshape(-1, 3).T[:, :, None]
    return np.concatenate(
        [
            tags >> np.arange(len(BLOCK_TAGS)) & 1,
            roles >> np.arange(len(ROLES)) & 1,
            roles & BOILERPLATE_MASK != 0,
            leaf_group == np.arange(len(_LEAF_TAG_GROUPS)),
        ],
        axis=1,
    )


def _structural_features(
    blocks: Sequence[Block], block_counts: np.ndarray
) -> np.ndarray:
    """Compute text length, link density, DOM distance to both neighbours and share of page text."""
    metrics = [
        (
            len(block.text),
            block.link_share,
            block.text[-1] in ".!?。",
            block.holder.depth,
            block.shared_depth,
            (block.holder.parent or block.holder).characters,
        )
        for block in blocks
    ]
    size, link_density, is_sentence, depth, shared_depth, parent_size = np.reshape(
        metrics, (-1, 6)
    ).T
    page_idx = row_indices(block_counts)
    position = concat_ranges(0, block_counts)
    page_size = np.bincount(page_idx, size)[page_idx]
    return np.column_stack(
        [
            np.log1p(np.minimum(size, 2000)) / 2 - 2,
            link_density,
            is_sentence,
            np.minimum(depth - shared_depth, 4) / 2,
            np.minimum(depth - np.roll(shared_depth, -1), 4) / 2,
            size / page_size,
            np.minimum(parent_size / page_size, 1),
            (position + 0.5) / block_counts[page_idx],
        ]
    )


def _hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    """Compute normalized term frequencies for each block using feature hashing."""
    words = split_words(
        pa.array([block.text for block in blocks], pa.string()), NOT_ALPHANUMERIC
    )
    buckets = (words.term_hashes() % WORD_BUCKETS)[words.codes]
    flat_idx = row_indices(words.per_text) * WORD_BUCKETS + buckets
    counts = np.bincount(flat_idx, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / np.maximum(words.per_text, 1)[:, None]
