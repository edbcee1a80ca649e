"""Streaming as-of join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.times import add_seconds
from emberlake.operators.rolling import with_latest_state
from emberlake.storage.batches import BatchFolder, BatchId, BatchPartition
from emberlake.storage.folders import Folder
from emberlake.storage.scratch import cached
from emberlake.streaming.control import StreamSettings
from emberlake.streaming.sinks import BatchWriter, for_each_batch


@dataclass(frozen=True)
class LatestStateJoin:
    """Enriches rows flagged by the ``asks`` column with their key's latest ``state`` as of their event time.

    A row is buffered until it is ``lateness_seconds`` behind the maximum event time, since its matching
    state may arrive in a later micro-batch. Rows that arrive behind this watermark are not dropped, but
    can only match states that are still retained.

    A stream-stream join would pair each row with every state in range and send a hot key to a single
    task. Instead, each micro-batch runs the batch operator and saves pending rows and recent
    states in the checkpoint directory for the next one.
    """

    key: str
    time: str
    state: str
    asks: str
    tolerance_seconds: int
    lateness_seconds: int

    def start(
        self, stream_df: DataFrame, write_batch: BatchWriter, settings: StreamSettings
    ) -> StreamingQuery:
        """Start the query, passing each enriched micro-batch, with ``state_ts`` added, to ``write_batch``."""
        buffer_dir = settings.checkpoint / "carried"
        return for_each_batch(
            stream_df,
            lambda df, batch: self._step(df, batch, buffer_dir, write_batch),
            settings,
        )

    def _step(
        self,
        batch_df: DataFrame,
        batch: BatchId,
        buffer_dir: Folder,
        write_batch: BatchWriter,
    ) -> bool:
        buffer = BatchFolder(buffer_dir, batch_df.schema)
        previous_parts = (
            [BatchPartition(BatchId(batch.writer, batch.number - 1))]
            if batch.number
            else []
        )
        event_time = F.col(self.time)
        needs_lookup = F.col(self.asks)
        has_state = F.col(self.state).isNotNull()

        with cached(batch_df.unionByName(buffer.scan(previous_parts))) as combined_df:
            (max_event_micros,) = combined_df.agg(
                F.unix_micros(F.max(event_time))
            ).first()
            watermark = add_seconds(
                F.timestamp_micros(F.lit(max_event_micros).cast("long")),
                -self.lateness_seconds,
            )

            retained_df = combined_df.filter(
                event_time >= add_seconds(watermark, -self.tolerance_seconds)
            )
            buffer.append(
                retained_df.withColumn(
                    self.asks, needs_lookup & (event_time > watermark)
                ),
                batch,
            )

            ready_df = combined_df.filter(
                (needs_lookup | has_state) & (event_time <= watermark)
            )
            return write_batch(
                with_latest_state(
                    ready_df, [self.key], self.time, self.state, self.tolerance_seconds
                ),
                batch,
            )
