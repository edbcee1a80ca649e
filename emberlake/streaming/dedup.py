"""Streaming deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.storage.table import Table
from emberlake.streaming.clock import CLOCK_COLUMN
from emberlake.streaming.control import StreamSettings
from emberlake.streaming.sinks import append_to_table


def append_distinct(
    stream_df: DataFrame, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate the stream, appending each distinct row in the micro-batch where it first appears.

    If the stream has a watermark on ``CLOCK_COLUMN``, a row's state is evicted once the watermark passes
    it, and later duplicates are dropped as late data; otherwise state is kept indefinitely.
    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. The aggregation emits every row updated by the batch, so new rows are identified by
    having equal first and last batch timestamps.
    """
    # In a streaming query this is the micro-batch start time, which is checkpointed and reused on replay.
    timestamped_df = stream_df.withColumn("_batch_ts", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_ts") == F.max("_batch_ts")).alias("_is_new")
    )
    return append_to_table(
        flagged_df.filter("_is_new").drop(CLOCK_COLUMN, "_is_new"),
        table,
        settings,
        "update",
    )
