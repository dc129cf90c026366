"""Deduplicate redelivered posts in a stream, regardless of how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.functions.dates import PERIOD_KEYS, with_period
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import PERIOD, struct
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sinks.tables import AppendTable


class DeduplicatingSink:
    """A sink that stores the rows for each ``post_id`` only from the first batch containing it.

    Streaming ``dropDuplicates`` must either evict old IDs or keep them all in executor state
    indefinitely. This sink stores them in Parquet, partitioned by month of the ``time`` column.
    Duplicates share the original's timestamp, so a batch is checked only against its own months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str = "created_at",
    ):
        self.table = AppendTable(spark, path, struct(schema, PERIOD), PERIOD_KEYS)
        self.time = time

    def admit(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Append and return the rows of new posts. Replaying a batch returns the same rows."""
        committed = self.table.batches()
        if batch_id not in committed:
            incoming = with_period(batch_df.distinct(), self.time)
            self.table.append(
                self._unseen(materialize(incoming)) if committed else incoming, batch_id
            )
        return self.table.read_batches(batch_id).drop(*PERIOD_KEYS)

    def read(self) -> DataFrame:
        return self.table.read().drop(*PERIOD_KEYS)

    def _unseen(self, incoming: DataFrame) -> DataFrame:
        """Return the rows whose ``post_id`` is not already stored.

        A small batch's IDs are broadcast, so the stored IDs are scanned but not shuffled.
        """
        stored_ids = self.table.read(self.table.partitions_of(incoming)).select(
            "post_id"
        )
        duplicates = lookup_join(
            stored_ids, incoming.select("post_id"), ["post_id"], "left_semi"
        )
        return incoming.join(duplicates, "post_id", "left_anti")
