"""Detect benchmark contamination: training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
)

from shelfpulse.llm.phrase_index import (
    WINDOW_WORDS,
    build_index,
    find_matches,
    get_indexed_documents,
)
from shelfpulse.sinks.files import OwnedFolder
from shelfpulse.sinks.scratch import get_shared_folder, materialize_to_parquet

# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Compute the ``contamination_report`` for ``docs`` using a temporary index."""
    spark = docs.sparkSession
    index_folder = OwnedFolder(spark, get_shared_folder(spark), "index")
    try:
        index = build_index(docs, f"{index_folder.path}/segments")
        return materialize_to_parquet(
            contamination_report(index, benchmark, window, slop)
        )
    finally:
        index_folder.remove()


def contamination_report(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return one row per indexed document, summarising its benchmark matches.

    ``benchmark`` needs ``item_id`` and ``text`` columns. In the result, ``n_hit`` is how many of
    the document's ``n_words`` are covered by a match, ``n_items`` is the number of distinct
    matching items, and ``items_sha256`` is the hash of their ids, sorted as strings and joined by
    commas. Items with a null id count towards ``n_hit`` but not ``n_items`` or the hash.

    A document with no words or no matches is never ``contaminated``, so an empty benchmark flags
    no documents.
    """
    matches = find_matches(index, benchmark, window, slop)
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    doc_stats = (
        matches.withColumn("newly_hit", new_hits)
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("hit"),
            sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
        )
    )
    n_hit = coalesce("hit", lit(0))
    items = coalesce("items", array().cast("array<string>"))
    return (
        get_indexed_documents(index)
        .join(doc_stats, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            size(items).cast("long").alias("n_items"),
            sha2(array_join(items, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )
