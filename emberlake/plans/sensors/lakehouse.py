"""End-to-end sensor pipeline: message bus to bronze and error queue, bronze to silver, silver to gold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.plans.sensors.bronze import Bronze
from emberlake.plans.sensors.gold import MINUTE_WINDOWS, GoldTable, Windowing
from emberlake.plans.sensors.register import Register, create_dimensions
from emberlake.plans.sensors.silver import SilverTable
from emberlake.sources.landed import stream_landed
from emberlake.storage.catalog import Database
from emberlake.storage.scratch import create_scratch_database
from emberlake.storage.table import TARGET_FILE_BYTES, Table
from emberlake.streaming.control import StreamGroup, StreamStarter, await_termination


class SensorLakehouse:
    """The bronze, silver and gold layers in one database.

    The layers share data only through their tables, and each stream has its own checkpoint, so they
    can stop and resume independently. ``max_bytes_per_batch`` limits how much upstream data silver
    and gold read per micro-batch.
    """

    def __init__(
        self,
        database: Database,
        windowing: Windowing = MINUTE_WINDOWS,
        reject_nan: bool = False,
        max_bytes_per_batch: int | None = None,
    ) -> None:
        self.database = database
        # Open downstream first so no layer is staler than those derived from it if the streams run elsewhere.
        self.gold = GoldTable.open(database, windowing)
        self.silver = SilverTable.open(database)
        self.bronze = Bronze.open(database)
        self._reject_nan = reject_nan
        self._max_bytes_per_batch = max_bytes_per_batch

    def run_once(self, messages: DataFrame, registry: Register) -> None:
        """Process new message envelopes through all layers, then stop."""
        create_dimensions(self.database, registry)
        for start_stream in self._streams(messages, interval=None):
            await_termination(start_stream())

    def serve(
        self, messages: DataFrame, registry: Register, interval: str = "10 seconds"
    ) -> StreamGroup:
        """Run the three streams concurrently until the returned group is stopped."""
        create_dimensions(self.database, registry)
        return StreamGroup(*self._streams(messages, interval))

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, full: bool = False
    ) -> None:
        """Compact and cluster the files appended since the last call. The streams may keep running."""
        self.bronze.table.compact(target_bytes=target_bytes, full=full)
        self.silver.table.compact(SilverTable.CLUSTER_BY, target_bytes, full=full)
        self.gold.compact(target_bytes, full=full)
        self.bronze.table.note_taken(self.database.checkpoints / "silver")
        self.silver.table.note_taken(self.database.checkpoints / "gold")

    def recover_unmatched(self) -> None:
        """Backfill silver with bronze readings that arrived before their sensors were registered.

        This first runs the silver stream to completion, so it cannot be called while the service is running.
        """
        readings = self.bronze.table.snapshot()
        await_termination(
            self.silver.start(self.followed(self.bronze.table, by="silver"))
        )
        self.silver.recover(readings)

    def followed(self, table: Table, by: str) -> DataFrame:
        """Read ``table`` as a streaming source for the downstream stream named ``by``."""
        return table.follow(self.database.checkpoints / by, self._max_bytes_per_batch)

    def rebuild_gold(self, since: date | None = None) -> None:
        """Recover the readings that gold dropped as late; see ``GoldTable.rebuild``."""
        until = self.gold.closed_until()
        self.gold.rebuild(self.silver.table.snapshot(), since, until)

    def _streams(
        self, messages: DataFrame, interval: str | None
    ) -> list[StreamStarter]:
        return [
            lambda: self.bronze.start(messages, interval, self._reject_nan),
            lambda: self.silver.start(
                self.followed(self.bronze.table, by="silver"), interval
            ),
            lambda: self.gold.start(
                self.followed(self.silver.table, by="gold"), interval
            ),
        ]


def run_sensor_job(
    messages: DataFrame, registry: Register, base_path: str, database: str
) -> SensorLakehouse:
    """Run the pipeline once, creating any missing tables under ``base_path`` and processing new messages."""
    lakehouse = SensorLakehouse(
        Database.create(messages.sparkSession, database, base_path)
    )
    lakehouse.run_once(messages, registry)
    return lakehouse


def sensor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sensor pipeline on the landed bus messages and return the gold table."""
    scratch_db = create_scratch_database(spark, "sensors")
    messages = stream_landed(spark, data_dir, "sensor_messages")
    lakehouse = run_sensor_job(
        messages,
        Register.read(spark, data_dir),
        scratch_db.folder.path,
        scratch_db.name,
    )
    return lakehouse.gold.dashboard().withColumn(
        "device_id", F.col("device_id").cast("int")
    )
