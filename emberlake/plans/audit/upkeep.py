"""Audit table maintenance: backfilling fields omitted from the schema and archiving old records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.operators.layout import repartition_for_write
from emberlake.plans.audit.ingest import JSON_PATH, parse_events, open_events
from emberlake.plans.audit.records import EVENT_SCHEMA
from emberlake.session import session_settings
from emberlake.sources.log_files import log_file_settings, read_log_lines
from emberlake.sources.schemas import TEXT, build_struct_from_paths
from emberlake.storage.catalog import Database
from emberlake.storage.checkpoints import read_checkpoint_source_files
from emberlake.storage.folders import Folder
from emberlake.storage.scratch import materialize
from emberlake.storage.table import Table

ARCHIVE_TABLE = "archived_events"


def add_fields(
    database: Database, input_path: str, checkpoint_path: str, fields: Mapping[str, str]
) -> Table:
    """Add string columns to the events table; ``fields`` maps column names to dotted JSON paths.

    Existing rows are backfilled from the ingested source files, or get nulls if those files no longer
    exist. Later loads populate the columns automatically. Fields already in the table are skipped.
    Run this only between ingestion runs.
    """
    table = open_events(database)
    existing_paths = {
        column.name.lower(): column.metadata.get(JSON_PATH) for column in table.schema
    }
    if conflicts := [
        name
        for name, path in fields.items()
        if existing_paths.get(name.lower(), path) != path
    ]:
        raise ValueError(f"the table has other columns named {', '.join(conflicts)}")
    build_struct_from_paths([*filter(None, existing_paths.values()), *fields.values()])
    columns = [
        StructField(name, TEXT, metadata={JSON_PATH: path})
        for name, path in fields.items()
    ]
    if not (
        columns := [
            column for column in columns if column.name.lower() not in existing_paths
        ]
    ):
        return table

    ingested_files = read_checkpoint_source_files(
        Folder.at(database.spark, checkpoint_path)
    )
    if ingested_files is None or ingested_files.isEmpty():
        table.widen(columns)
        return table
    with session_settings(
        database.spark, log_file_settings(database.spark, input_path)
    ):
        lines = lookup(
            read_log_lines(database.spark, input_path),
            materialize_unless_small(ingested_files.distinct()),
            "file",
            "semi",
        )
        reparsed = parse_events(lines, StructType(columns))
        file_count = max(table.files().count(), 1)
        table.widen(
            columns,
            lambda existing: repartition_for_write(
                _backfill_columns(reparsed, existing), file_count, ["event_ts"]
            ),
        )
    return table


def archive_expired(database: Database, cutoff: datetime) -> Table:
    """Move events older than ``cutoff`` to ``archived_events`` and return the archive table.

    Events with a null timestamp are not moved. The ingestion checkpoint tracks the source files, so
    archived events are not ingested again. Rerun this function to complete an interrupted move.
    """
    events = open_events(database)
    archive = Table(database, ARCHIVE_TABLE, EVENT_SCHEMA)
    if missing_columns := [
        column for column in events.schema if column.name not in archive.schema.names
    ]:
        archive.widen(missing_columns)
    events.move_to(archive, F.col("event_ts") < cutoff)
    return archive


def _backfill_columns(reparsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Backfill new columns from ``reparsed`` into ``existing``, joining on a hash of all ``EVENT_SCHEMA`` fields.

    If rows with the same hash differ in the new columns, each variant is assigned to as many existing
    rows as it has occurrences in ``reparsed``.
    """
    new_columns = [name for name in reparsed.columns if name not in existing.columns]
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(EVENT_SCHEMA.names)), 256)).alias(
        "_digest"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_digest").orderBy("values")
    )
    variants = materialize(
        reparsed.groupBy(row_hash, F.struct(new_columns).alias("values"))
        .count()
        .withColumn("until", cumulative_count)
        .groupBy("_digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("until", "values"))).alias("_variants")
        )
    )
    joined = lookup(
        existing.select("*", row_hash), variants, "_digest", "left"
    ).withColumn("_turn", F.lit(1))
    is_ambiguous = F.zeroifnull(F.array_size("_variants")) > 1
    if not variants.filter(is_ambiguous).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("_digest").orderBy("_digest")
        )
        joined = joined.filter(~is_ambiguous).union(
            joined.filter(is_ambiguous).withColumn("_turn", row_number)
        )
    assigned_variant = F.get(
        F.filter("_variants", lambda variant: variant["until"] >= F.col("_turn")), 0
    )
    return joined.withColumn("_own", assigned_variant["values"]).select(
        *existing.columns, "_own.*"
    )
