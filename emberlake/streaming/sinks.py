"""Sinks that write every micro-batch exactly once, even when Spark replays it after a crash."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberlake.session import TIMESTAMP_STATISTICS, session_settings
from emberlake.storage.batches import BatchFolder, BatchId
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import cached
from emberlake.storage.table import Table
from emberlake.streaming.control import StreamSettings

# Writes a batch and returns True, or returns False if the batch was already written.
BatchWriter = Callable[[DataFrame, BatchId], bool]


def for_each_batch(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` for every micro-batch, with a batch ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        if not write_batch(batch_df, BatchId(settings.query_id(), batch_number)):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return settings.start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    )


def append_to_table(
    stream_df: DataFrame,
    table: Table | BatchFolder,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append to a table that other jobs may concurrently stream from, update and compact."""
    return for_each_batch(stream_df, table.append, settings, output_mode)


def append_to_file_sink(
    stream_df: DataFrame, database: Database, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append to a catalog table using Spark's built-in file sink. This query must be the only writer."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", (database.folder / name).path
    )
    with session_settings(stream_df.sparkSession, TIMESTAMP_STATISTICS):
        return StreamSettings.of(database, name, interval).start(
            writer, database.qualified(name)
        )


def fan_out(
    stream_df: DataFrame,
    routes: Mapping[Table | BatchFolder, Callable[[DataFrame], DataFrame]],
    settings: StreamSettings,
) -> StreamingQuery:
    """Compute each micro-batch once, then apply each route's transform and append the result to its target.

    If the job fails between two writes, the restart writes only to the targets that are missing the batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> bool:
        with cached(batch_df):
            written = [
                target.append(transform(batch_df), batch_id)
                for target, transform in routes.items()
            ]
        return any(written)

    return for_each_batch(stream_df, write_batch, settings)


def overwrite_each_batch(
    aggregated_df: DataFrame, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation after every micro-batch."""

    def write_batch(batch_df: DataFrame, _batch_id: BatchId) -> bool:
        table.replace(batch_df)
        return True

    return for_each_batch(aggregated_df, write_batch, settings, "complete")
