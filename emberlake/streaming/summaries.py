"""A summary table with one row per key, updated incrementally from a stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberlake.storage.batches import BatchId
from emberlake.storage.catalog import Database
from emberlake.storage.table import Table
from emberlake.streaming.control import StreamSettings
from emberlake.streaming.sinks import for_each_batch

# Batches between incremental compactions (recent changes only) and full compactions (whole table), respectively.
BATCHES_PER_MERGE = 30
BATCHES_PER_COMPACTION = 30 * BATCHES_PER_MERGE


class KeyedSummary:
    """Upserts new rows into the table ``name``, which exposes one row per key.

    ``measures`` maps each non-key column to a SQL aggregate that must give the same result whether it is
    computed in one pass or from partial aggregates. Each batch writes one row per affected key, and the
    table's view merges those with the existing rows on read.
    """

    def __init__(
        self, database: Database, name: str, schema: str, measures: Mapping[str, str]
    ) -> None:
        self.table = Table(database, name, schema, merge=measures)
        self._keys = [
            column for column in self.table.schema.names if column not in measures
        ]

    def seed(self, history_df: DataFrame) -> None:
        """Backfill rows that predate the stream. Only the first call has any effect."""
        self.merge(history_df, BatchId("history"))

    def merge(self, batch_df: DataFrame, batch_id: BatchId) -> bool:
        """Upsert a batch unless it was already written. Return whether the batch was new."""
        is_new = self.table.append(batch_df, batch_id)
        if (batch_id.number + 1) % BATCHES_PER_MERGE == 0:
            self.table.compact(
                self._keys, full=(batch_id.number + 1) % BATCHES_PER_COMPACTION == 0
            )
        return is_new

    def start(self, stream_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that upserts every micro-batch of the stream."""
        return for_each_batch(stream_df, self.merge, settings)
