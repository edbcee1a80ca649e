"""Audit table operations: registration, preview, deduplication and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.joins import sparse_lookup
from emberlake.plans.audit.records import EVENT_SCHEMA, with_event_ts
from emberlake.sources.landed import read_landed
from emberlake.storage.batches import BatchId
from emberlake.storage.catalog import scan_folder
from emberlake.storage.scratch import materialize, create_scratch_database
from emberlake.storage.table import Table


def deduplicate_events(records: DataFrame) -> DataFrame:
    """Keep the latest full record per ``event_id``, with its number of occurrences in ``copies``.

    Records with a null ID cannot be matched and are all kept. Duplicates are detected from the ID
    column alone, so only duplicated events have their full rows shuffled. Map-side aggregation
    prevents a heavily duplicated event from causing skew.
    """
    duplicate_ids = materialize(
        records.dropna(subset="event_id")
        .groupBy("event_id")
        .count()
        .filter("count > 1")
    )
    latest_record = F.max_by(
        F.struct(*records.columns),
        F.struct("event_version", "event_time", "event_name"),
    )
    deduped = (
        sparse_lookup(records, duplicate_ids, "event_id", "semi")
        .groupBy("event_id")
        .agg(latest_record.alias("kept"), F.count("*").alias("copies"))
        .select("kept.*", "copies")
    )
    return deduped.unionByName(
        sparse_lookup(records, duplicate_ids, "event_id", "anti").withColumn(
            "copies", F.lit(1)
        )
    )


def table_shape(df: DataFrame, read_by: str) -> DataFrame:
    """Return the row count and top-level column count as a single row labelled with ``read_by``."""
    return df.agg(
        F.lit(read_by).alias("read_by"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def audit_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a folder as a table (twice, to simulate a rerun) and count its rows by table name and by path."""
    database = create_scratch_database(spark, "audit")
    folder = database.folder / "records"
    read_landed(spark, data_dir, "audit_records").write.parquet(folder.path)
    database.register_folder("records", folder)
    database.register_folder("records", folder)
    by_name = spark.sql(f"SELECT * FROM {database.qualified('records')}")
    return table_shape(by_name, "name").unionByName(
        table_shape(scan_folder(folder), "path")
    )


def audit_table_preview(
    spark: SparkSession, data_dir: str, row_count: int = 20
) -> DataFrame:
    """Preview up to ``row_count`` arbitrary records, scanning only as many files as needed."""
    preview = read_landed(spark, data_dir, "audit_records").select(
        "event_id",
        "event_time",
        "event_name",
        "event_source",
        "recipient_account_id",
        "source_ip_address",
        "error_code",
        "read_only",
        "user_identity.principal_id",
    )
    return preview.limit(row_count)


def audit_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated events to a table and return each event with its occurrence count."""
    events = deduplicate_events(read_landed(spark, data_dir, "audit_records"))
    table = Table(
        create_scratch_database(spark, "audit"),
        "distinct_events",
        events.schema,
        first_rows=events,
    )
    return table.read().select(
        "event_id", "event_version", "event_time", "event_name", "copies"
    )


def audit_cluster_by_time(
    spark: SparkSession, data_dir: str, min_files: int = 8
) -> DataFrame:
    """Write the records to a table, cluster it by event time, and return each row with its data file."""
    table = Table(create_scratch_database(spark, "audit"), "events", EVENT_SCHEMA)
    table.append(
        with_event_ts(read_landed(spark, data_dir, "audit_records")), BatchId("history")
    )
    table.compact(["event_ts"], min_files=min_files)
    return table.read().select(
        "event_id", "event_ts", "event_name", F.input_file_name().alias("file_id")
    )
