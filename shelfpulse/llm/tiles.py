"""Compute one tile of the product of the incidence matrix and its transpose within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfpulse.llm.arrays import (
    slice_by_weight,
    from_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)

_PRODUCTS_PER_BATCH = 1_000_000
_DENSE_COLUMNS_PER_BATCH = 1024
# Dense multiplication is cheaper for columns that affect more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 0.004


@dataclass(frozen=True)
class _Side:
    """A block of matrix rows in compressed sparse column (CSC) format."""

    height: int
    rows: np.ndarray
    weights: np.ndarray
    per_column: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, codes: np.ndarray, n_columns: int) -> "_Side":
        weights, row_counts = from_list_array(block["weights"])
        order = np.argsort(codes)
        column_counts = np.bincount(codes, minlength=n_columns)
        rows = row_indices(row_counts)[order]
        return cls(
            block.num_rows,
            rows,
            weights[order],
            column_counts,
            lengths_to_offsets(column_counts),
        )

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of these columns' entries, and each entry's index into ``columns``."""
        counts = self.per_column[columns]
        return concat_ranges(self.starts[columns], counts), row_indices(counts)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        entry_idx, column_idx = self.entries(columns)
        matrix = np.zeros((self.height, len(columns)))
        matrix[self.rows[entry_idx], column_idx] = self.weights[entry_idx]
        return matrix


def find_tile_links(
    left: pa.Table, right: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and overlaps of pairs meeting the similarity threshold.

    Sets of sizes a and b have Jaccard similarity >= t if and only if they share at least
    (a + b) * t / (1 + t) elements.
    """
    overlaps = _compute_overlaps(left, right)
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    i, j = np.nonzero((100 + percent) * overlaps >= percent * size_sums)
    return i, j, overlaps[i, j].astype(np.int64)


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component, given undirected edges."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _compute_overlaps(left_block: pa.Table, right_block: pa.Table) -> np.ndarray:
    columns = [
        from_list_array(block["columns"])[0] for block in (left_block, right_block)
    ]
    unique_columns, codes = np.unique(np.concatenate(columns), return_inverse=True)
    left = _Side.of(left_block, codes[: len(columns[0])], len(unique_columns))
    right = _Side.of(right_block, codes[len(columns[0]) :], len(unique_columns))
    overlaps = np.zeros((left.height, right.height))
    product_counts = left.per_column * right.per_column
    is_dense = product_counts > _DENSITY_THRESHOLD * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        batch_columns = dense_columns[start : start + _DENSE_COLUMNS_PER_BATCH]
        overlaps += left.dense(batch_columns) @ np.sign(right.dense(batch_columns)).T

    sparse_columns = np.flatnonzero((product_counts > 0) & ~is_dense)
    for batch in slice_by_weight(product_counts[sparse_columns], _PRODUCTS_PER_BATCH):
        left_entries, column_idx = left.entries(sparse_columns[batch])
        right_entries, left_idx = right.entries(sparse_columns[batch][column_idx])
        flat_idx = (
            left.rows[left_entries[left_idx]] * right.height + right.rows[right_entries]
        )
        np.add.at(
            overlaps.reshape(-1), flat_idx, right.weights[right_entries].astype(float)
        )
    return overlaps
