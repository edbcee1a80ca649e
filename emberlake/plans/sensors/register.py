"""The sensor registry: reference data for each sensor's type and location."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.joins import lookup, lookup_chain, materialize_unless_small
from emberlake.sources.landed import read_landed
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import Table

SENSORS_TABLE = "sensors"
LOCATIONS_TABLE = "locations"


@dataclass(frozen=True)
class Register:
    """The three registry tables, each with one row per key."""

    sensors: DataFrame
    sensor_types: DataFrame
    locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Register:
        """Load the registry from a directory of landed tables."""
        return cls(
            *(
                read_landed(spark, data_dir, name)
                for name in ("sensors", "sensor_types", "locations")
            )
        )

    @classmethod
    def from_rows(
        cls,
        spark: SparkSession,
        sensors: Sequence[tuple],
        sensor_types: Sequence[tuple],
        locations: Sequence[tuple],
    ) -> Register:
        """Build a small registry from in-memory rows that match the landed table schemas."""
        tables = {
            "sensors": sensors,
            "sensor_types": sensor_types,
            "locations": locations,
        }
        return cls(
            *(
                materialize_unless_small(
                    spark.createDataFrame(rows, LANDED_TABLE_SCHEMAS[name])
                )
                for name, rows in tables.items()
            )
        )

    def sensor_dimension(self) -> DataFrame:
        """Inner-join sensors to their type attributes and drop the type keys."""
        return lookup(self.sensors, self._types, "s_st_id").drop("s_st_id", "st_id")

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the sensor and location dimensions by table name, each sorted by key within partitions."""
        return {
            SENSORS_TABLE: self.sensor_dimension().sortWithinPartitions("device_id"),
            LOCATIONS_TABLE: self.locations.sortWithinPartitions("l_id"),
        }

    def with_type(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``l_id``, ``st_id`` and the type attributes for each row's ``device_id``."""
        return lookup_chain(
            df, {"device_id": self.sensors, "s_st_id": self._types}, how
        ).drop("s_st_id")

    def with_location(self, df: DataFrame) -> DataFrame:
        """Join location attributes on ``l_id``, dropping rows with an unknown location."""
        return lookup(df, self.locations, "l_id")

    def matched(self, df: DataFrame) -> DataFrame:
        """Join sensor, type and location attributes, keeping only rows that match all three tables."""
        lookup_tables = {
            "device_id": self.sensors,
            "s_st_id": self._types,
            "l_id": self.locations,
        }
        return lookup_chain(df, lookup_tables).drop("s_st_id")

    def with_mismatch(self, df: DataFrame) -> DataFrame:
        """Add ``mismatch``: the first reason ``matched`` would drop the row, or null if the row matches."""
        lookup_tables = {
            "device_id": self.sensors.withColumn("_has_sensor", F.lit(True)),
            "s_st_id": self._types,
            "l_id": self.locations.select("l_id", F.lit(True).alias("_has_location")),
        }
        mismatch_reason = (
            F.when(F.col("device_id").isNull(), "no_device")
            .when(F.col("_has_sensor").isNull(), "unknown_device")
            .when(F.col("st_id").isNull(), "unknown_type")
            .when(F.col("_has_location").isNull(), "unknown_location")
        )
        return lookup_chain(df, lookup_tables, "left").select(
            *df.columns, mismatch_reason.alias("mismatch")
        )

    @property
    def _types(self) -> DataFrame:
        """Sensor types with the join key ``s_st_id`` added. ``st_id`` is retained to indicate a match."""
        return self.sensor_types.withColumn("s_st_id", F.col("st_id"))


def create_dimensions(database: Database, registry: Register) -> None:
    """Create and populate the sensor and location dimension tables, skipping any that already exist."""
    for table_name, df in registry.dimensions().items():
        if not database.has_table(table_name):
            Table(database, table_name, df.schema, first_rows=df)


def replace_dimension(database: Database, table_name: str, df: DataFrame) -> None:
    """Overwrite a dimension table. A running silver stream picks up the change in its next micro-batch."""
    Table(database, table_name, df.schema).replace(df)


def sensor_dimension_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent dimension setup twice, simulating a restart, and return each sensor with its location."""
    database = create_scratch_database(spark, "dimensions")
    registry = Register.read(spark, data_dir)
    create_dimensions(database, registry)
    create_dimensions(database, registry)

    sensors = database.read(SENSORS_TABLE)
    sensors_with_location = lookup(
        sensors, database.read(LOCATIONS_TABLE), "l_id", "left"
    )
    return sensors_with_location.select(*sensors.columns, "name", "city")
