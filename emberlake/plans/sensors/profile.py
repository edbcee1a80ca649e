"""Per-device temperature range and mean, computed directly from the message bus to detect sensors that read high."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.plans.sensors.messages import decode
from emberlake.sources.landed import stream_landed
from emberlake.storage.catalog import Database, quote_identifier
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import Table
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.sinks import overwrite_each_batch

PROFILE_TABLE = "device_profile"
PROFILE_SCHEMA = "device_id int, min_temp double, max_temp double, mean_temp double"


def device_profile(
    messages: DataFrame, view_name: str = "decoded_messages"
) -> DataFrame:
    """Decode a batch or stream of envelopes into the temp view ``view_name`` and profile it per device.

    Faulty messages are included: a device with only faulty messages gets null aggregates, and messages
    without a device ID are grouped into one row.
    """
    decode(messages).createOrReplaceTempView(quote_identifier(view_name))
    aggregates = "min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp"
    return messages.sparkSession.sql(
        f"SELECT device_id, {aggregates} FROM {quote_identifier(view_name)} GROUP BY device_id"
    )


def open_profile_table(database: Database) -> Table:
    """Create or open the profile table."""
    return Table(database, PROFILE_TABLE, PROFILE_SCHEMA)


def start_live_profile(
    messages: DataFrame, database: Database, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the profile table, exposing the decoded stream as the view ``<database>_messages``."""
    profile = device_profile(messages, f"{database.name}_messages")
    return overwrite_each_batch(
        profile,
        open_profile_table(database),
        StreamSettings.of(database, PROFILE_TABLE, trigger_interval),
    )


def sensor_live_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running minimum, maximum and mean per device once the stream has caught up."""
    database = create_scratch_database(spark, "profile")
    await_termination(
        start_live_profile(stream_landed(spark, data_dir, "sensor_messages"), database)
    )
    return database.read(PROFILE_TABLE).orderBy("device_id")
