"""Store a corpus's token ids as ORC files sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks read independently.
Each stripe has a row index with min/max statistics and a Bloom filter on each row group's document
ids, so a document lookup decodes only the row groups that may match.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from shelfpulse.llm.corpus import select_document_texts
from shelfpulse.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.sinks.files import literal
from shelfpulse.sinks.scratch import materialize_to_parquet

_SCHEMA = "doc_id long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings for stripes (read parallelism) and row groups (skipping, min. 1,000 rows)."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # Format version 0.12 uses the more efficient RLE v2 encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document without truncation and write the token ids to a new directory.

    Rows are sorted by ``doc_id`` within each file and across files in filename order. A null or
    empty text yields only the end-of-document token. Rows with a null id are dropped, duplicate ids
    are written once, and other columns are ignored. Empty input produces a directory with no rows.
    """
    # Sort first: range partitioning samples its input, which would run tokenization twice.
    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    encoded = sorted_docs.mapInArrow(partial(_encode_batches, vocabulary), _SCHEMA)
    encoded.write.options(**layout.options()).orc(output_dir)


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for all documents, or only for those in ``doc_ids``.

    Filters on ``doc_id`` are pushed down and prune stripes and row groups using ORC metadata.
    """
    tokens = spark.read.schema(_SCHEMA).orc(literal(input_dir))
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokens: DataFrame) -> DataFrame:
    """Return each document's ``start`` offset in the token stream, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    checksums = materialize_to_parquet(
        tokens.mapInArrow(
            _checksum_batches, "doc_id long, n_tokens long, ids_crc32 long"
        )
    )
    end_offsets = (
        sort_within_groups(checksums, [], ["doc_id"])
        .with_running_sums(end=col("n_tokens"))
        .rows()
    )
    start = col("end") - col("n_tokens")
    return end_offsets.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, lengths in vocabulary.encode(batches):
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": to_list_array(ids.astype(np.int32), lengths),
            }
        )


def _checksum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lengths = from_list_array(batch["ids"])
        spans = pairwise(lengths_to_offsets(lengths))
        checksums = [
            zlib.crc32(ids[start:end].astype(TOKEN_DTYPE)) for start, end in spans
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths.astype(np.int64),
                "ids_crc32": pa.array(checksums, pa.int64()),
            }
        )
