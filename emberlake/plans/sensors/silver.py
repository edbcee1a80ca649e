"""The silver layer: readings enriched with sensor attributes, location attributes and alert flags."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberlake.operators.joins import lookup_chain
from emberlake.plans.sensors.readings import is_too_cold, is_too_hot
from emberlake.plans.sensors.register import (
    LOCATIONS_TABLE,
    SENSORS_TABLE,
    Register,
    create_dimensions,
)
from emberlake.sources.landed import read_landed, stream_landed
from emberlake.sources.schemas import READING_SCHEMA
from emberlake.storage.batches import BatchId
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import Table
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.sinks import for_each_batch

SILVER_SCHEMA = (
    "l_id bigint, device_id bigint, event_ts timestamp, temperature double, "
    "sensor_type string, manufacturer string, min_accept_temp double, max_accept_temp double, "
    "name string, city string, latitude float, longitude float, "
    "temp_high_alert boolean, temp_low_alert boolean, arrival_ts timestamp"
)


def with_alert_flags(matched_readings: DataFrame) -> DataFrame:
    """Add high and low alert flags. A value equal to the limit is not an alert, and a null limit yields null."""
    return matched_readings.withColumns(
        {"temp_high_alert": is_too_hot(), "temp_low_alert": is_too_cold()}
    )


def enrich_readings(readings: DataFrame, registry: Register) -> DataFrame:
    """Enrich a batch or stream of readings into silver rows, dropping those with no registry match."""
    return with_alert_flags(registry.matched(readings)).select(
        StructType.fromDDL(SILVER_SCHEMA).names
    )


def count_alerts_per_device(silver: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count readings and alerts per device and ``group_keys``, based on the limits in effect at write time."""
    return silver.groupBy("device_id", *group_keys).agg(
        F.count("*").alias("event_no"),
        F.count_if("temp_high_alert").alias("high_alerts"),
        F.count_if("temp_low_alert").alias("low_alerts"),
    )


@dataclass(frozen=True)
class SilverTable:
    """The silver table. Requires the dimension tables in the same database. ``recovered`` marks backfilled rows."""

    CLUSTER_BY: ClassVar = ("event_ts",)

    table: Table
    database: Database

    @classmethod
    def open(cls, database: Database) -> SilverTable:
        """Create or open the table ``silver``."""
        return cls(
            Table(database, "silver", f"{SILVER_SCHEMA}, recovered boolean"), database
        )

    def start(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that enriches readings and appends them to the table.

        The dimensions are re-read by name for every micro-batch, so new sensors and limits apply to new
        readings without a restart. Existing rows are not updated.
        """
        return for_each_batch(
            readings,
            self._store,
            StreamSettings.of(self.database, "silver", trigger_interval),
        )

    def recover(self, readings: DataFrame) -> None:
        """Backfill the ``readings`` that now match the dimensions but are missing from the table.

        The stream must already have processed all of them, or it would append them again. The comparison preserves
        duplicates, so a reading is backfilled even if an identical one arrived after the sensor was registered.
        """
        # Get the batch ID first, so that only one of two concurrent backfills can commit.
        batch_id = self.table.next_batch("recovery")
        reading_schema = StructType.fromDDL(READING_SCHEMA)
        matched_readings = (
            self._enriched(readings).select(reading_schema.names).to(reading_schema)
        )
        missing_readings = matched_readings.exceptAll(
            self.table.snapshot().select(reading_schema.names)
        )
        self.table.append(
            self._enriched(missing_readings).withColumn("recovered", F.lit(True)),
            batch_id,
        )

    def _store(self, readings: DataFrame, batch_id: BatchId) -> bool:
        return self.table.append(
            self._enriched(readings).withColumn("recovered", F.lit(False)), batch_id
        )

    def _enriched(self, readings: DataFrame) -> DataFrame:
        dimensions = {
            "device_id": self.database.read(SENSORS_TABLE),
            "l_id": self.database.read(LOCATIONS_TABLE),
        }
        return with_alert_flags(lookup_chain(readings, dimensions))


def sensor_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed readings into silver and return the stored table."""
    database = create_scratch_database(spark, "silver")
    create_dimensions(database, Register.read(spark, data_dir))
    silver = SilverTable.open(database)
    await_termination(silver.start(stream_landed(spark, data_dir, "sensor_readings")))
    return silver.table.read().drop("arrival_ts", "recovered")


def sensor_enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all landed readings against the current registry in one batch, without writing the result."""
    return enrich_readings(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )
