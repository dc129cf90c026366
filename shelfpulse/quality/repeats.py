"""Deduplication of sales from reloaded or copied files.

A load is the set of records sharing a ``file_id`` and ``loaded_at``. Identical rows within a load
are legitimate sales, so deduplication must work on whole loads and cannot use ``distinct``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, struct

from shelfpulse.functions.numbers import fingerprint, row_count, total_qty
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.schemas import SALE
from shelfpulse.sinks.scratch import materialize

LOAD_KEYS = ["file_id", "loaded_at"]


def summarize_loads(records: DataFrame) -> DataFrame:
    """Return the ``row_count``, ``qty`` and ``fingerprint`` of each load."""
    return records.groupBy(LOAD_KEYS).agg(
        row_count(), total_qty(), fingerprint(*SALE.names)
    )


def find_replaced_loads(records: DataFrame) -> DataFrame:
    """Return the loads replaced by a later load of the same file."""
    loads = materialize(records.select(LOAD_KEYS).distinct())
    return loads.join(_get_latest_loads(loads), LOAD_KEYS, "left_anti")


def keep_latest_loads(records: DataFrame) -> DataFrame:
    """Keep only the latest load of each file.

    The records are anti-joined to the replaced loads, which are far fewer than the latest loads
    and so can usually be broadcast.
    """
    replaced_loads = materialize(find_replaced_loads(records))
    return lookup_join(records, replaced_loads, LOAD_KEYS, "left_anti").select(
        records.columns
    )


def find_duplicate_files(
    records: DataFrame, loads: DataFrame | None = None
) -> DataFrame:
    """Find files whose latest load has exactly the same rows as a file with a smaller id.

    Candidates are grouped by an order-independent fingerprint, taking the smallest id as the
    original. Only candidates are compared row by row. False positives are regrouped among
    themselves, so a fingerprint collision costs time but cannot change the result.

    If ``loads`` (``summarize_loads`` output for some or all files) is given, only those are checked.
    """
    pending = materialize(
        _get_latest_loads(summarize_loads(records) if loads is None else loads)
    )
    duplicates = []
    while True:
        candidates = materialize(_find_duplicate_candidates(pending))
        false_positives = materialize(_find_false_positives(records, candidates))
        confirmed = candidates.join(false_positives, "file_id", "left_anti")
        duplicates.append(confirmed.filter("file_id <> original_id"))
        if false_positives.isEmpty():
            return union_by_name(*duplicates).select(
                "file_id", "original_id", "row_count", "qty"
            )
        pending = materialize(pending.join(false_positives, "file_id", "left_semi"))


def _get_latest_loads(loads: DataFrame) -> DataFrame:
    return top_n_per_group(loads, ["file_id"], [desc("loaded_at")], 1).drop("rank")


def _find_duplicate_candidates(files: DataFrame) -> DataFrame:
    match_keys = ["row_count", "fingerprint"]
    original_id = F.min("file_id").alias("original_id")
    groups = files.groupBy(match_keys).agg(original_id, count("*").alias("n"))
    return lookup_join(files, materialize(groups.filter("n > 1").drop("n")), match_keys)


def _find_false_positives(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find candidates whose rows or row frequencies differ from those of their original.

    Both files have the same row count, so a one-way comparison is sufficient.
    """
    row_frequencies = materialize(
        lookup_join(records, candidates.select(*LOAD_KEYS, "original_id"), LOAD_KEYS)
        .groupBy("original_id", "file_id", *SALE.names)
        .count()
        .select("original_id", "file_id", struct(*SALE.names, "count").alias("entry"))
    )
    original_rows = row_frequencies.filter("file_id = original_id").drop("file_id")
    candidate_rows = row_frequencies.filter("file_id <> original_id")
    unmatched = lookup_join(
        candidate_rows, original_rows, ["original_id", "entry"], "left_anti"
    )
    return unmatched.select("file_id").distinct()
