"""Streaming queries that monitor incoming audit records.

Records can be streamed directly from log files or from the events table. Each ``start_`` function
writes the table named in its docstring to the given database and resumes from its checkpoint
there. Without an ``interval``, the query processes the available data and stops.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.times import HOUR, MINUTE
from emberlake.plans.audit.records import (
    error_share,
    records_in_files,
    filter_timestamped_records,
)
from emberlake.sources.landed import read_landed, stream_landed
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import Table
from emberlake.streaming.clock import aggregate_windows, with_watermark_clock
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.dedup import append_distinct
from emberlake.streaming.sinks import append_to_file_sink
from emberlake.streaming.summaries import KeyedSummary

KEY_USAGE_SCHEMA = (
    "access_key_id string, first_ts timestamp, last_ts timestamp, "
    "call_count bigint, new_calls bigint, last_service string"
)


def start_error_windows(
    records: DataFrame,
    database: Database,
    interval: str | None = None,
    window_seconds: int = HOUR,
    lateness_seconds: int = 15 * MINUTE,
) -> StreamingQuery:
    """Stream call and error counts per account, service and closed window to ``error_windows``."""
    watermarked = with_watermark_clock(
        filter_timestamped_records(records), "event_ts", lateness_seconds
    )
    measures = [
        F.count("*").alias("call_count"),
        F.count("error_code").alias("error_count"),
        error_share(),
    ]
    windows = aggregate_windows(
        watermarked, ["recipient_account_id", "event_source"], measures, window_seconds
    )
    return append_to_file_sink(windows, database, "error_windows", interval)


def to_key_usage_rows(records: DataFrame, are_new: bool) -> DataFrame:
    """Convert each call that has a valid timestamp and an access key to a key usage row."""
    usage_rows = filter_timestamped_records(records).select(
        "user_identity.access_key_id",
        F.col("event_ts").alias("first_ts"),
        F.col("event_ts").alias("last_ts"),
        F.lit(1).alias("call_count"),
        F.lit(int(are_new)).alias("new_calls"),
        F.col("event_source").alias("last_service"),
    )
    return usage_rows.filter(F.col("access_key_id").isNotNull())


def open_key_usage(database: Database) -> KeyedSummary:
    """Create or open the ``key_usage`` summary table."""
    measures = {
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
        "call_count": "sum(call_count)",
        "new_calls": "sum(new_calls)",
        "last_service": "max(struct(last_ts, last_service)).last_service",
    }
    return KeyedSummary(database, "key_usage", KEY_USAGE_SCHEMA, measures)


def start_key_usage(
    records: DataFrame,
    database: Database,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Track each access key's first and last use in ``key_usage``, seeded from ``history`` on the first run."""
    summary = open_key_usage(database)
    if history is not None:
        summary.seed(to_key_usage_rows(history, are_new=False))
    return summary.start(
        to_key_usage_rows(records, are_new=True),
        StreamSettings.of(database, "key_usage", interval),
    )


def standard_rules() -> dict[str, Column]:
    """Return detection rules for any root usage and for successful logging or access policy changes."""
    is_successful_write = ~F.col("read_only") & F.col("error_code").isNull()
    return {
        "root_use": F.col("user_identity.type") == "Root",
        "logging_change": is_successful_write
        & (F.col("event_source") == "journal.cloud.example"),
        "policy_change": is_successful_write
        & (F.col("event_source") == "identity.cloud.example"),
    }


def start_findings(
    records: DataFrame,
    rules: Mapping[str, Column],
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream one row per record and matching rule to ``findings``, dropping duplicates however late they arrive."""
    matched_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    findings = records.select(
        F.explode(matched_rules.cast("array<string>")).alias("rule_name"),
        "event_id",
        "event_time",
        "event_name",
        "recipient_account_id",
        "user_identity.principal_id",
        "source_ip_address",
    )
    table = Table(database, "findings", findings.schema)
    return append_distinct(
        findings, table, StreamSettings.of(database, "findings", interval)
    )


def audit_stream_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files into deduplicated findings for root usage and logging or access policy changes."""
    database = create_scratch_database(spark, "monitor")
    output_fields = (
        "eventID",
        "eventTime",
        "eventName",
        "recipientAccountId",
        "sourceIPAddress",
        "userIdentity",
    )
    files = stream_landed(spark, data_dir, "audit_files")
    records = records_in_files(
        files, *output_fields, "eventSource", "readOnly", "errorCode"
    )
    await_termination(start_findings(records, standard_rules(), database))
    return database.read("findings")


def audit_stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call and error counts per account and service from a stream of log files."""
    database = create_scratch_database(spark, "monitor")
    files = stream_landed(spark, data_dir, "audit_files")
    records = records_in_files(
        files, "eventTime", "recipientAccountId", "eventSource", "errorCode"
    )
    await_termination(start_error_windows(records, database))
    return database.read("error_windows")


def audit_stream_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each access key was first and last used, to find keys that can be retired."""
    database = create_scratch_database(spark, "monitor")
    files = stream_landed(spark, data_dir, "audit_files")
    records = records_in_files(files, "userIdentity", "eventTime", "eventSource")
    await_termination(
        start_key_usage(
            records, database, history=read_landed(spark, data_dir, "audit_records")
        )
    )
    return database.read("key_usage")
