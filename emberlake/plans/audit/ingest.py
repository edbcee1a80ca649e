"""Ingest audit log files into a time-clustered catalog table with one row per event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.plans.audit.records import (
    EVENT_SCHEMA,
    expand_record_struct,
    parse_records,
    with_event_ts,
)
from emberlake.session import session_settings
from emberlake.sources.log_files import ALL_FOLDERS, log_file_settings, stream_log_lines
from emberlake.sources.schemas import AUDIT_RECORD_SCHEMA, build_struct_from_paths
from emberlake.storage.batches import BatchFolder
from emberlake.storage.catalog import Database
from emberlake.storage.folders import Folder
from emberlake.storage.table import TARGET_FILE_BYTES, Table
from emberlake.storage.versions import TableVersion
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.sinks import append_to_table

EVENTS_TABLE = "events"

# Metadata key for the source JSON path of a column added through schema evolution.
JSON_PATH = "json_path"


def parse_events(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Explode each ``line``'s ``Records`` into rows with ``event_ts``, all declared fields and any added columns."""
    records = parse_records(F.col("line"), AUDIT_RECORD_SCHEMA)
    json_paths = {
        field.name: field.metadata[JSON_PATH]
        for field in schema
        if JSON_PATH in field.metadata
    }
    if not json_paths:
        return with_event_ts(
            expand_record_struct(lines.select(F.explode(records).alias("record")))
        )
    added_fields = parse_records(
        F.col("line"), build_struct_from_paths(json_paths.values())
    )
    zipped = lines.select(
        F.inline(F.arrays_zip(records.alias("record"), added_fields.alias("other")))
    )
    values = (
        reduce(Column.getField, path.split("."), F.col("other")).alias(name)
        for name, path in json_paths.items()
    )
    return with_event_ts(expand_record_struct(zipped.select("record", *values)))


def open_events(database: Database) -> Table:
    """Create or open the events table."""
    return Table(database, EVENTS_TABLE, EVENT_SCHEMA)


def run_audit_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    database: str = "audit",
    *,
    folders: str = ALL_FOLDERS,
    max_files_per_batch: int | None = None,
    cluster: bool = True,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Table:
    """Incrementally load the files that arrived since the last scheduled run, then stop.

    Each file is loaded exactly once into a directory under ``output_path``, which is registered as
    ``<database>.events`` after the load completes. If ``cluster`` is set, data loaded since the last
    compaction is then compacted and clustered by event time.
    """
    base_folder = BatchFolder(
        Folder.at(spark, output_path) / EVENTS_TABLE, EVENT_SCHEMA
    )
    target = TableVersion.latest(base_folder).widened(base_folder)
    settings = StreamSettings(
        f"{database}_{EVENTS_TABLE}", Folder.at(spark, checkpoint_path)
    )
    with session_settings(spark, log_file_settings(spark, input_path, folders)):
        events = parse_events(
            stream_log_lines(spark, input_path, folders, max_files_per_batch),
            target.schema,
        )
        await_termination(append_to_table(events, target, settings))

    table = open_events(Database.create(spark, database, output_path))
    if cluster:
        table.compact(["event_ts"], target_bytes)
    return table


def load_status(events: DataFrame) -> DataFrame:
    """Return one row with the table's row count, distinct event count and latest event timestamp."""
    return events.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.max("event_ts").alias("latest_event_ts"),
    )
