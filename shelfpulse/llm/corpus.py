"""Corpus table loading and the document id handling shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, max_by, struct

from shelfpulse.operators.joins import fits_broadcast
from shelfpulse.sinks.scratch import materialize_to_parquet
from shelfpulse.sources.dataset import table_path

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 4 << 20)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table and configure the Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` per key.

    If there are no duplicates, only the key column is shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    max_row = max_by(struct("*"), struct(order_by))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id with ``deduplicate_by_key``."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and drop those whose id is in ``excluded_docs``."""
    excluded_ids = materialize_to_parquet(excluded_docs.select("doc_id"))
    excluded_ids = (
        broadcast(excluded_ids) if fits_broadcast(excluded_ids) else excluded_ids
    )
    unique_docs = deduplicate_by_key(docs)
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def assign_fold(n_folds: int) -> Column:
    """Return a zero-based fold from the CRC-32 of the id as a string, reproducible in any system."""
    return crc32(col("doc_id").cast("string")) % n_folds
