"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing runs on counts (following Krell
et al., "Efficient Sequence Packing without Cross-contamination", 2021). The plan size depends only
on the capacity, and the packing is as tight as a single sequential run over the whole corpus.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shelfpulse.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from shelfpulse.sinks.scratch import materialize_to_parquet

SEQUENCE_CAPACITY = 4096

# Salt buckets per length when ranking. Avoids skew, since most pieces may have the same length.
_RANK_PARTITIONS = 512


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in [``first_rank``, ``end_rank``).

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at
    ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize the documents, splitting only those longer than ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the
    document, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only the end token. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are ignored.
    """
    return select_document_texts(docs).mapInArrow(
        partial(_encode_and_split, vocabulary, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Existing columns with those names are replaced; other columns pass through. Pieces of equal
    length fill slots in an order determined by ``doc_id`` and ``piece``, so the result does not
    depend on input order or partitioning. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), _RANK_PARTITIONS)
    input_df = pieces.drop("sequence_id", "offset")
    salted_df = materialize_to_parquet(
        input_df.select(struct("*").alias("row"), "length", salt.alias("part"))
    )
    histogram = dict(salted_df.groupBy("length").count().take(capacity + 1))
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan_df = spark.createDataFrame(plan_slots(histogram, capacity), schema).coalesce(1)
    assigned_df = (
        _rank_within_length(salted_df)
        .join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit-decreasing bin packing on a histogram of piece lengths.

    Each length splits off at most two sequence groups, and filling a group at least halves its
    remaining capacity, so the plan has fewer than ``4 * capacity * log2(2 * capacity)`` rows.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    # One empty sequence per piece is always enough; unused sequences never appear in the plan.
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while pending := histogram[length] - rank:
            free_space, first_seq, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            per_seq = min(free_space // length, pending)
            n_used = min(group_size, pending // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_used * per_seq
            insort(
                groups, _SequenceGroup(free_space - per_seq * length, first_seq, n_used)
            )
            if n_used < group_size:
                insort(
                    groups,
                    _SequenceGroup(free_space, first_seq + n_used, group_size - n_used),
                )
    return plan


def _rank_within_length(salted_df: DataFrame) -> DataFrame:
    """Rank pieces per length: row number in the salt bucket plus the sizes of preceding buckets."""
    cumulative_window = Window.partitionBy("length").orderBy("part")
    preceding_count = F.sum("count").over(cumulative_window) - col("count")
    bucket_offsets = (
        salted_df.groupBy("length", "part")
        .count()
        .withColumn("earlier", preceding_count)
        .drop("count")
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered_df = salted_df.withColumn("place", row_number().over(bucket_window) - 1)
    return numbered_df.join(bucket_offsets, ["length", "part"]).withColumn(
        "rank", expr("earlier + place")
    )


def _encode_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, doc_lengths in vocabulary.encode(batches):
        pieces_per_doc = -(-doc_lengths // capacity)
        doc_idx = row_indices(pieces_per_doc)
        piece_idx = concat_ranges(0, pieces_per_doc)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        offsets = (lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
