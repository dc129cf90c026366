"""Strategies for merging a batch into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.sinks.tables import VersionedTable


def merge(
    table: VersionedTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: str | None = None,
) -> bool:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored_df, changes)``.

    Returns False if there was nothing to write, e.g. the batch was already merged. For a
    partitioned table ``changes`` is evaluated twice, so checkpoint it if it is expensive.
    """
    committed_batches = table.batches()
    if batch in committed_batches:
        return False
    if not committed_batches:
        return table.replace(merge_fn(table.read(), changes), batch)
    partitions = table.partitions_of(changes)
    return bool(partitions) and table.replace(
        merge_fn(table.read(partitions), changes), batch
    )


def add_totals(
    table: VersionedTable, changes: DataFrame, amounts: Sequence[str], batch: str
) -> bool:
    """Add a batch's ``amounts`` columns to the stored totals, grouping by all other columns."""
    keys = [name for name in table.schema.names if name not in amounts]
    sums = [F.sum(name).alias(name) for name in amounts]

    def sum_by_key(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return stored_df.unionByName(new_df).groupBy(keys).agg(*sums)

    return merge(table, changes, sum_by_key, batch)


def upsert(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str], batch: str
) -> bool:
    """Upsert a batch into the table, matching rows on ``keys`` with null-safe equality."""

    def upsert_rows(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        join_condition = [stored_df[key].eqNullSafe(new_df[key]) for key in keys]
        return stored_df.join(new_df, join_condition, "left_anti").unionByName(new_df)

    return merge(table, changes, upsert_rows, batch)
