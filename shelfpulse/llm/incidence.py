"""Build the document by n-gram incidence matrix, pruned to entries that can yield a similar pair.

The matrix is transposed in blocks of columns. Columns with a single document contribute to no
overlap and are dropped at that stage; columns with identical document sets are merged into one
weighted column. Rows are then reassembled and kept only if their remaining weight can still reach
the similarity threshold.

N-grams and columns are identified by 64-bit hashes. A collision only matters within a single pair
of documents, so its probability does not grow with the corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    sort_array,
    struct,
)

from shelfpulse.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.words import split_words, iter_text_chunks
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sinks.scratch import materialize_to_parquet

COLUMN_BLOCK_ENTRIES = 500_000
# An n-gram in this many documents is known to be shared, so its entries need not go to one task.
HOT_COLUMN_ROWS = 100
# Only the most frequent hot n-grams are broadcast; the rest are transposed like any other column.
MAX_HOT_COLUMNS = 1_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and a similarity from 1 to 100"
            )


@dataclass(frozen=True)
class IncidenceMatrix:
    """The pruned incidence matrix, with identical shingle sets grouped into equivalence classes.

    ``members`` maps every ``doc_id`` to its ``n_shingles`` and ``class_id``.

    ``rows`` holds the classes that may match another: ``row`` (the class id), ``size``, and the
    ``columns`` and their ``weights``, rarest first. Two matching rows share a column among the
    first ``prefix`` of both (prefix filter), and the size of each is between the other's
    ``least_partner`` and ``largest_partner`` (length filter). ``commonness`` is the mean document
    frequency of a row's shingles.
    """

    members: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    docs: DataFrame, settings: SimilaritySettings
) -> IncidenceMatrix:
    """Build the pruned matrix in two scans of the texts, without shuffling the texts themselves."""
    texts = select_document_texts(docs)
    profiles = materialize_to_parquet(
        texts.mapInArrow(
            partial(_profile_shingle_sets, settings.words),
            "doc_id long, n_shingles long, fingerprint binary,"
            " repeated array<struct<shingle: long, holders: long>>",
        )
    )
    members = materialize_to_parquet(_with_class_ids(profiles.drop("repeated")))
    n_entries = members.agg(F.sum("n_shingles")).first()[0] or 0
    sc = docs.sparkSession.sparkContext
    n_blocks = max(
        math.ceil(n_entries / COLUMN_BLOCK_ENTRIES), 4 * sc.defaultParallelism
    )
    hot_columns = sc.broadcast(_find_hot_columns(profiles))

    def merge_block_columns(block: pa.Table) -> pa.Table:
        return _merge_shared_columns(hot_columns, block)

    shared_entries = (
        texts.mapInArrow(
            partial(_partition_columns, settings.words, n_blocks, hot_columns),
            "block long, shingles array<long>, doc_ids array<long>",
        )
        .groupBy("block")
        .applyInArrow(
            merge_block_columns, "row long, column long, holders long, weight long"
        )
    )
    return IncidenceMatrix(
        members,
        materialize_to_parquet(
            _build_candidate_rows(shared_entries, members, settings.percent)
        ),
    )


def _with_class_ids(profiles: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` among documents with the same shingle set.

    An empty set has no fingerprint, so each such document forms its own class.
    """
    duplicate_classes = (
        profiles.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        profiles, materialize_to_parquet(duplicate_classes), ["fingerprint"], "left"
    )
    class_id = coalesce("class_id", "doc_id")
    return joined.select("doc_id", "n_shingles", class_id.alias("class_id"))


def _find_hot_columns(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and lower bounds on document frequency."""
    top_shingles = (
        profiles.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") >= HOT_COLUMN_ROWS)
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_HOT_COLUMNS)
        .toArrow()
        .sort_by("shingle")
    )
    return top_shingles["shingle"].to_numpy(), top_shingles["holders"].to_numpy()


def _build_candidate_rows(
    shared_entries: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Assemble the rows that can still match, with their prefix and length filter bounds.

    A match needs an overlap of at least ``percent`` of each set, all of it from the first common
    column onwards.
    """
    sizes = members.filter("doc_id = class_id").selectExpr(
        "doc_id AS row", "n_shingles AS size"
    )
    freq_window = Window.partitionBy("row").orderBy(desc("holders"), desc("column"))
    suffix_weight = F.sum("weight").over(
        freq_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_entries = sort_array(collect_list(struct("holders", "column", "weight")))
    return (
        shared_entries.repartition("row")
        .groupBy("row", "holders", "column")
        .agg(F.sum("weight").alias("weight"))
        .join(sizes, "row")
        .withColumn("in_prefix", 100 * suffix_weight >= percent * col("size"))
        .groupBy("row", "size")
        .agg(
            sorted_entries.alias("entries"),
            count_if("in_prefix").cast("int").alias("prefix"),
            F.sum("weight").alias("shared"),
            F.sum(col("holders") * col("weight")).alias("held"),
        )
        .filter("prefix > 0")
        .selectExpr(
            "row",
            "size",
            f"(size * {percent} + 99) DIV 100 AS least_partner",
            f"shared * {100 + percent} DIV {percent} - size AS largest_partner",
            "prefix",
            "held / size AS commonness",
            "entries.column AS columns",
            "entries.weight AS weights",
        )
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(texts)
    word_to_text = row_indices(words.per_text)
    # Zero-pad each text so that one shorter than the shingle width yields a single, padded shingle.
    offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.int64)
    positions = np.arange(len(word_to_text)) + word_to_text * (width - 1)
    padded[positions] = words.term_hashes()[words.codes]
    factors = mix64(np.arange(width)) | 1
    hashes = sum(
        padded[i : i + offsets[-1]] * factor for i, factor in enumerate(factors)
    )
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = mix64(hashes[concat_ranges(offsets[:-1], counts)])
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    shingle_to_text = row_indices(counts)
    run_starts, _ = find_runs(shingle_to_text, shingles)
    return shingles[run_starts], np.bincount(
        shingle_to_text[run_starts], minlength=len(texts)
    )


def _profile_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size and fingerprint of each document's shingle set.

    The first row of each chunk also lists the shingles found in more than one of its documents.
    """
    for chunk in iter_text_chunks(batches):
        shingles, sizes = _shingle_sets(chunk["text"], width)
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        distinct, doc_freqs = np.unique(shingles, return_counts=True)
        repeated = pa.record_batch({"shingle": distinct, "holders": doc_freqs}).filter(
            doc_freqs > 1
        )
        list_lengths = np.where(np.arange(len(sizes)) == 0, repeated.num_rows, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "repeated": to_list_array(repeated.to_struct_array(), list_lengths),
            }
        )


def _partition_columns(
    width: int, blocks: int, hot: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition entries into blocks by shingle, or by document for hot columns to avoid skew."""
    hot_shingles = pa.array(hot.value[0])
    for chunk in iter_text_chunks(batches):
        shingles, sizes = _shingle_sets(chunk["text"], width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        is_hot = pc.is_in(shingles, hot_shingles).to_numpy(zero_copy_only=False)
        block_ids = (shingles % blocks).astype(np.min_scalar_type(blocks))
        block_ids[is_hot] = mix64(doc_ids[is_hot]) % blocks
        order = np.argsort(block_ids, kind="stable")
        run_starts, run_lengths = find_runs(block_ids[order])
        yield pa.record_batch(
            {
                "block": block_ids[order[run_starts]].astype(np.int64),
                "shingles": to_list_array(shingles[order], run_lengths),
                "doc_ids": to_list_array(doc_ids[order], run_lengths),
            }
        )


def _merge_shared_columns(hot: Broadcast, block: pa.Table) -> pa.Table:
    """Merge shared columns with identical document sets into one weighted entry per row.

    Columns are keyed by a hash of their document set; hot columns keep their shingle hash.
    """
    shingles = from_list_array(block["shingles"])[0]
    doc_ids = from_list_array(block["doc_ids"])[0]
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    run_starts, run_lengths = find_runs(shingles)
    column_ids = np.add.reduceat(mix64(doc_ids), run_starts)
    doc_freqs = run_lengths.copy()

    distinct, (hot_shingles, hot_freqs) = shingles[run_starts], hot.value
    positions = np.minimum(np.searchsorted(distinct, hot_shingles), len(distinct) - 1)
    found = distinct[positions] == hot_shingles
    column_ids[positions[found]], doc_freqs[positions[found]] = (
        hot_shingles[found],
        hot_freqs[found],
    )

    shared_indices = np.flatnonzero(doc_freqs > 1)
    entry_to_column = np.repeat(shared_indices, run_lengths[shared_indices])
    entries = pa.table(
        {
            "row": doc_ids[
                concat_ranges(run_starts[shared_indices], run_lengths[shared_indices])
            ],
            "column": column_ids[entry_to_column],
            "holders": doc_freqs[entry_to_column],
        }
    )
    grouped = entries.group_by(entries.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
