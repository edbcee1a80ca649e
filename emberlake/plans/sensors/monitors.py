"""Streaming queries that monitor incoming sensor readings.

Each ``start_`` function writes the table named in its docstring to the given database, and resumes
from its checkpoint there. Without an ``interval`` it processes the available data and stops.

Event-time streams accept ``max_clock_lead_seconds``, which prevents a device with a fast clock from
advancing the watermark and making other devices' readings late; see ``drop_future_readings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.numbers import is_finite
from emberlake.functions.times import DAY, MINUTE
from emberlake.plans.sensors.messages import decode, is_fault
from emberlake.plans.sensors.readings import (
    alert_share,
    alert_side,
    is_alert,
    filter_identifiable_readings,
    filter_valid_readings,
    drop_future_readings,
)
from emberlake.plans.sensors.register import Register
from emberlake.plans.sensors.silver import enrich_readings
from emberlake.session import session_settings
from emberlake.sources.landed import stream_landed
from emberlake.sources.schemas import READING_SCHEMA
from emberlake.storage.batches import BatchId
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import Table
from emberlake.streaming.asof import LatestStateJoin
from emberlake.streaming.clock import (
    CLOCK_COLUMN,
    aggregate_windows,
    to_event_time,
    with_watermark_clock,
)
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.dedup import append_distinct
from emberlake.streaming.sinks import append_to_file_sink, for_each_batch
from emberlake.streaming.summaries import KeyedSummary

DEVICE_STATE_SCHEMA = f"{READING_SCHEMA}, event_no bigint, status string"
FAULT_CONTEXT_SCHEMA = (
    "shard_id string, sequence_number bigint, device_id int, "
    "fault_ts timestamp, good_ts timestamp, good_temp double"
)

# Merge sessions locally so that a high-volume device's raw readings are not all shuffled to one task.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_dedup(
    readings: DataFrame,
    database: Database,
    interval: str | None = None,
    lateness_seconds: int = 2 * DAY,
    max_clock_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Deduplicate readings by device, event time and temperature, and append them to ``distinct_readings``."""
    filtered_df = drop_future_readings(readings, max_clock_lead_seconds)
    measurements_df = filter_identifiable_readings(filtered_df).select(
        "device_id", "event_ts", "temperature"
    )
    table = Table(database, "distinct_readings", measurements_df.schema)
    settings = StreamSettings.of(database, "distinct_readings", interval)
    return append_distinct(
        with_watermark_clock(measurements_df, "event_ts", lateness_seconds),
        table,
        settings,
    )


def open_device_states(database: Database) -> KeyedSummary:
    """Create or open ``device_states``."""
    fields = ("event_ts", "arrival_ts", "temperature", "status")
    aggregations = {
        name: f"max(struct({', '.join(fields)})).{name}" for name in fields
    } | {"event_no": "sum(event_no)"}
    return KeyedSummary(database, "device_states", DEVICE_STATE_SCHEMA, aggregations)


def start_device_states(
    readings: DataFrame,
    registry: Register,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each device's latest reading by event time, reading count and status into ``device_states``.

    The status reflects the thresholds in effect when the reading was written.
    """
    states = open_device_states(database)
    status = F.when(F.col("st_id").isNull(), "unknown").otherwise(
        F.coalesce(alert_side(), F.lit("normal"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> bool:
        updates_df = registry.with_type(batch_df, "left").withColumns(
            {"event_no": F.lit(1), "status": status}
        )
        return states.merge(updates_df, batch_id)

    return for_each_batch(
        filter_valid_readings(readings),
        upsert_batch,
        StreamSettings.of(database, "device_states", interval),
    )


def start_location_alarms(
    silver: DataFrame,
    database: Database,
    interval: str | None = None,
    *,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
    min_readings: int = 10,
    min_alert_share: float = 0.25,
    lateness_seconds: int = MINUTE,
    max_clock_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Append closed sliding windows in which a location reaches ``min_alert_share`` to ``location_alarms``."""
    watermarked_df = with_watermark_clock(
        filter_valid_readings(drop_future_readings(silver, max_clock_lead_seconds)),
        "event_ts",
        lateness_seconds,
    )
    aggregations = [
        F.count("*").alias("event_no"),
        F.count_if(is_alert()).alias("alert_no"),
        F.max("temperature").alias("max_temp"),
    ]
    windows_df = aggregate_windows(
        watermarked_df, ["l_id"], aggregations, window_seconds, slide_seconds
    )
    alarms_df = windows_df.select(
        "window_start",
        "window_end",
        "l_id",
        "event_no",
        "alert_no",
        alert_share(),
        "max_temp",
    ).filter(
        (F.col("event_no") >= min_readings) & (F.col("alert_share") >= min_alert_share)
    )
    return append_to_file_sink(alarms_df, database, "location_alarms", interval)


def start_offline_alerts(
    readings: DataFrame,
    database: Database,
    interval: str | None = None,
    silence_seconds: int = 10 * MINUTE,
    lateness_seconds: int = MINUTE,
    max_clock_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Append an alert to ``offline_alerts`` when a device stops reporting for ``silence_seconds``.

    Each period of activity is a session window. It closes as other devices advance the watermark,
    so the alert fires without waiting for the offline device to report again.
    """
    sessions_df = (
        with_watermark_clock(
            filter_identifiable_readings(
                drop_future_readings(readings, max_clock_lead_seconds)
            ),
            "event_ts",
            lateness_seconds,
        )
        .groupBy(
            "device_id", F.session_window(CLOCK_COLUMN, f"{silence_seconds} seconds")
        )
        .agg(F.max("event_ts").alias("last_ts"))
    )
    alerts_df = sessions_df.select(
        "device_id", "last_ts", to_event_time("session_window.end").alias("offline_ts")
    )
    with session_settings(readings.sparkSession, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        return append_to_file_sink(alerts_df, database, "offline_alerts", interval)


def start_fault_context(
    messages: DataFrame,
    database: Database,
    interval: str | None = None,
    lookback_seconds: int = 5 * MINUTE,
    lateness_seconds: int = MINUTE,
    max_clock_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Append each fault to ``fault_context`` with its device's last valid reading within ``lookback_seconds``."""
    events_df = filter_identifiable_readings(
        drop_future_readings(decode(messages), max_clock_lead_seconds)
    ).select(
        "shard_id",
        "sequence_number",
        "device_id",
        "event_ts",
        is_fault().alias("is_fault"),
        F.when(is_finite("temperature"), F.col("temperature")).alias("good_temp"),
    )
    table = Table(database, "fault_context", FAULT_CONTEXT_SCHEMA)
    asof_join = LatestStateJoin(
        "device_id",
        "event_ts",
        "good_temp",
        "is_fault",
        lookback_seconds,
        lateness_seconds,
    )
    column_renames = {"event_ts": "fault_ts", "state_ts": "good_ts"}
    return asof_join.start(
        events_df,
        lambda joined_df, batch_id: table.append(
            joined_df.withColumnsRenamed(column_renames), batch_id
        ),
        StreamSettings.of(database, "fault_context", interval),
    )


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that resent readings do not inflate counts and alerts."""
    database = create_scratch_database(spark, "monitor")
    await_termination(
        start_dedup(stream_landed(spark, data_dir, "sensor_readings"), database)
    )
    return database.read("distinct_readings")


def sensor_stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading and alert status, upserted from the stream."""
    database = create_scratch_database(spark, "monitor")
    readings = stream_landed(spark, data_dir, "sensor_readings")
    await_termination(
        start_device_states(readings, Register.read(spark, data_dir), database)
    )
    return database.read("device_states").select(
        "device_id", "event_ts", "temperature", "event_no", "status"
    )


def sensor_stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for locations with at least 25% of readings out of range in a five-minute window."""
    database = create_scratch_database(spark, "monitor")
    silver = enrich_readings(
        stream_landed(spark, data_dir, "sensor_readings"),
        Register.read(spark, data_dir),
    )
    await_termination(start_location_alarms(silver, database))
    return database.read("location_alarms")


def sensor_stream_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for devices that stopped reporting for ten minutes."""
    database = create_scratch_database(spark, "monitor")
    await_termination(
        start_offline_alerts(
            stream_landed(spark, data_dir, "sensor_readings"), database
        )
    )
    return database.read("offline_alerts")


def sensor_stream_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fault messages to the last valid reading, to check whether faults follow overheating."""
    database = create_scratch_database(spark, "monitor")
    await_termination(
        start_fault_context(stream_landed(spark, data_dir, "sensor_messages"), database)
    )
    return database.read("fault_context")
