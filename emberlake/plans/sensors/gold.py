"""The gold layer: one row per device and time window, for the monitoring dashboard."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timezone
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.times import (
    DAY,
    MINUTE,
    period_start,
    seconds_between,
    utc_date,
)
from emberlake.plans.sensors.readings import alert_share, drop_future_readings
from emberlake.plans.sensors.register import Register
from emberlake.plans.sensors.silver import enrich_readings, sensor_enriched_history
from emberlake.sources.landed import stream_landed
from emberlake.storage.batches import BatchId
from emberlake.storage.catalog import Database
from emberlake.storage.checkpoints import read_committed_watermark
from emberlake.storage.scratch import cached, create_scratch_database
from emberlake.storage.table import TARGET_FILE_BYTES, Table
from emberlake.streaming.clock import (
    aggregate_windows,
    to_event_time,
    with_watermark_clock,
)
from emberlake.streaming.control import StreamSettings, await_termination
from emberlake.streaming.sinks import append_to_table, for_each_batch

WINDOW_KEY = ["window_start", "window_end", "device_id"]
LOCATION_COLUMNS = ["name", "latitude", "longitude"]
METRIC_COLUMNS = ["mean_temp", "event_no", "alert_no", "alert_share"]
DASHBOARD_COLUMNS = [*WINDOW_KEY, *LOCATION_COLUMNS, *METRIC_COLUMNS]
GOLD_SCHEMA = (
    "window_start timestamp, window_end timestamp, device_id bigint, "
    "name string, latitude float, longitude float, "
    "mean_temp double, event_no bigint, alert_no bigint, alert_share double, "
    "late_no bigint, window_date date"
)


@dataclass(frozen=True)
class Windowing:
    """Window duration and allowed lateness.

    A single device with a fast clock advances the watermark and closes windows early for all devices.
    If ``max_clock_lead_seconds`` is set, the stream drops readings whose event time is that far ahead
    of their arrival time; a backfill still includes them.
    """

    seconds: int = MINUTE
    lateness_seconds: int = MINUTE
    max_clock_lead_seconds: int | None = None

    def is_late(self) -> Column:
        """Return whether a reading arrived after its window end plus the allowed lateness."""
        delay = seconds_between(period_start("event_ts", self.seconds), "arrival_ts")
        return delay > self.seconds + self.lateness_seconds


MINUTE_WINDOWS = Windowing()


def aggregate_device_windows(
    silver: DataFrame, window_seconds: int = MINUTE, lateness_seconds: int = MINUTE
) -> DataFrame:
    """Compute mean temperature, reading count and alert metrics per device and epoch-aligned window.

    Accepts batch or streaming input. Readings without an event time are excluded. ``alert_no`` is null
    if missing thresholds leave the alert status of every reading null. Only partial aggregates are
    shuffled, so high-volume devices do not cause skew.
    """
    in_alert = F.col("temp_high_alert") | F.col("temp_low_alert")
    aggregations = [
        F.avg("temperature").alias("mean_temp"),
        F.count("*").alias("event_no"),
        F.sum(in_alert.cast("long")).alias("alert_no"),
    ]
    watermarked_df = with_watermark_clock(silver, "event_ts", lateness_seconds)
    aggregated_df = aggregate_windows(
        watermarked_df, ["device_id", *LOCATION_COLUMNS], aggregations, window_seconds
    )
    return aggregated_df.select("*", alert_share())


def add_up_windows(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Combine stored and late window aggregates, preferring the stored row's location columns."""
    combined_df = stored.withColumn("_rank", F.lit(0)).unionByName(
        late.withColumn("_rank", F.lit(1))
    )
    aggregated_df = combined_df.groupBy(*WINDOW_KEY, "window_date").agg(
        F.min_by(F.struct(*LOCATION_COLUMNS), "_rank").alias("_place"),
        (F.sum(F.col("mean_temp") * F.col("event_no")) / F.sum("event_no")).alias(
            "mean_temp"
        ),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("event_no", "alert_no", "late_no")
        ),
    )
    return aggregated_df.select("*", "_place.*", alert_share()).select(stored.columns)


def fuller_windows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the row with the highest reading count per window and device, preferring the new row on ties."""
    combined_df = stored.withColumn("_rank", F.lit(0)).unionByName(
        new.withColumn("_rank", F.lit(1))
    )
    most_complete_row = F.max_by(
        F.struct(stored.columns), F.struct("event_no", "_rank")
    )
    return (
        combined_df.groupBy(WINDOW_KEY)
        .agg(most_complete_row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class GoldTable:
    """The gold table, partitioned by day. ``late_no`` counts the readings added by ``merge_late``."""

    # ``window_end`` is derived from ``window_start``. Including it would weight time twice as much as device.
    CLUSTER_BY: ClassVar = ("window_start", "device_id")

    # Files never span daily partitions, so data skipping by device needs several files per day.
    FILES_PER_DAY: ClassVar = 4

    table: Table
    database: Database
    windowing: Windowing

    @classmethod
    def open(
        cls, database: Database, windowing: Windowing = MINUTE_WINDOWS
    ) -> GoldTable:
        """Create or open the table ``gold``."""
        return cls(
            Table(database, "gold", GOLD_SCHEMA, partition_by="window_date"),
            database,
            windowing,
        )

    def start(self, silver: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a stream that appends each window once, when the watermark reaches the window end.

        The window's state is then evicted and any later readings for it are dropped. If a batch job
        wrote the window before the stream first ran, the row with more readings is kept.
        """
        windows_df = self._rows(
            drop_future_readings(silver, self.windowing.max_clock_lead_seconds)
        )
        settings = StreamSettings.of(self.database, "gold", interval)
        if (stored_until := self._last_open_window_stored()) is None:
            return append_to_table(windows_df, self.table, settings)

        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> bool:
            with cached(batch_df):
                if batch_df.filter(
                    F.unix_seconds("window_end") <= stored_until
                ).count():
                    return self.table.upsert(batch_df, fuller_windows, batch_id)
                return self.table.append(batch_df, batch_id)

        return for_each_batch(windows_df, write_batch, settings)

    def backfill(self, silver: DataFrame) -> None:
        """Overwrite the table with windows computed from ``silver``, including late readings.

        If the stream has run, windows that are still open are left for it to write.
        """
        if (closed_until := self.closed_until()) is None:
            self.table.replace(self._rows(silver))
        else:
            self.table.replace(
                self._rows(silver.filter(F.col("event_ts") < closed_until)),
                F.col("window_end") > closed_until,
            )

    def rebuild(
        self, silver: DataFrame, since: date | None = None, until: Column | None = None
    ) -> None:
        """Recompute closed windows from the silver table to recover readings dropped as late.

        If ``since`` is set, earlier UTC days are neither read nor rewritten. Open windows are left to
        the stream, which may keep running. If it runs in another session, call ``closed_until`` before
        reading silver and pass the result as ``until``. If the stream has never run, all stored windows
        are treated as closed.
        """
        window_duration = F.unix_seconds("window_end") - F.unix_seconds("window_start")
        for (seconds,) in self.table.read().select(window_duration).take(1):
            if seconds != self.windowing.seconds:
                raise ValueError(
                    f"the stored windows last {seconds} seconds, not {self.windowing.seconds}"
                )
        if until is None and (until := self.closed_until()) is None:
            (max_window_end,) = (
                self.table.read().agg(F.unix_seconds(F.max("window_end"))).first()
            )
            until = F.timestamp_seconds(F.lit(max_window_end).cast("long"))
        if since:
            # A window spanning midnight belongs to the previous day's partition, so exclude it entirely.
            midnight = int(datetime.combine(since, time(), timezone.utc).timestamp())
            first_window_start = midnight + -midnight % self.windowing.seconds
            silver = silver.filter(
                F.col("event_ts") >= F.timestamp_seconds(F.lit(first_window_start))
            )
        self.table.upsert(
            self._rows(silver.filter(F.col("event_ts") < until)),
            lambda stored, rebuilt: stored.filter(
                F.col("window_end") > until
            ).unionByName(rebuilt),
            self.table.next_batch("rebuild"),
        )

    def merge_late(self, silver: DataFrame, delivery: str) -> None:
        """Merge late silver rows into the table. Idempotent per ``delivery`` name.

        Only the affected daily partitions are rewritten. Raises ``ValueError`` if any row belongs to
        a window that is still open, because the stream would later write a duplicate of that window.
        """
        closed_until = self.closed_until()
        if (
            closed_until is not None
            and not silver.filter(F.col("event_ts") >= closed_until).isEmpty()
        ):
            raise ValueError(
                "some readings belong to windows that the stream has not closed; send them through it"
            )
        late_df = self._rows(silver).withColumn("late_no", F.col("event_no"))
        self.table.upsert(late_df, add_up_windows, BatchId(f"late-{delivery}"))

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        min_files: int = 1,
        full: bool = False,
    ) -> None:
        """Compact the table, clustering by window and device to enable data skipping on either."""
        self.table.compact(
            self.CLUSTER_BY, target_bytes, min_files, full, self.FILES_PER_DAY
        )

    def closed_until(self) -> Column | None:
        """Return the end of the last closed window, even if empty, or ``None`` if the stream never ran."""
        watermark = read_committed_watermark(
            StreamSettings.of(self.database, "gold").checkpoint
        )
        if watermark is None:
            return None
        return period_start(
            to_event_time(F.timestamp_millis(F.lit(watermark))), self.windowing.seconds
        )

    def dashboard(self) -> DataFrame:
        """Return the stored windows without their bookkeeping columns."""
        return self.table.read().select(DASHBOARD_COLUMNS)

    def _last_open_window_stored(self) -> int | None:
        """Where the last window ends that the table has although the stream has not closed it, in seconds."""
        if not self.table.was_rewritten():
            return None
        stored_df = self.table.read()
        closed_until = self.closed_until()
        if closed_until is not None:
            stored_df = stored_df.filter(
                (F.col("window_date") >= utc_date(closed_until))
                & (F.col("window_end") > closed_until)
            )
        return stored_df.agg(F.unix_seconds(F.max("window_end"))).first()[0]

    def _rows(self, silver: DataFrame) -> DataFrame:
        windows_df = aggregate_device_windows(
            silver, self.windowing.seconds, self.windowing.lateness_seconds
        )
        return windows_df.withColumns(
            {"late_no": F.lit(0), "window_date": utc_date("window_start")}
        )


def sensor_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute dashboard metrics over all landed readings in one batch, without writing a table."""
    return aggregate_device_windows(sensor_enriched_history(spark, data_dir))


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per device and UTC day for historical analysis."""
    return aggregate_device_windows(sensor_enriched_history(spark, data_dir), DAY)


def sensor_gold_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed readings into gold and return the windows that have closed."""
    gold = GoldTable.open(create_scratch_database(spark, "gold"))
    readings = stream_landed(spark, data_dir, "sensor_readings")
    await_termination(
        gold.start(enrich_readings(readings, Register.read(spark, data_dir)))
    )
    return gold.dashboard()


def sensor_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold table from all landed readings, including late readings and the latest windows."""
    gold = GoldTable.open(create_scratch_database(spark, "gold"))
    gold.backfill(sensor_enriched_history(spark, data_dir))
    return gold.dashboard()


def sensor_gold_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold from on-time readings, upsert the late ones, and return each row with its merge action."""
    gold = GoldTable.open(create_scratch_database(spark, "gold"))
    silver = sensor_enriched_history(spark, data_dir)
    gold.backfill(silver.filter(~gold.windowing.is_late()))
    gold.merge_late(silver.filter(gold.windowing.is_late()), delivery="landed")

    late_count = F.col("late_no")
    action = (
        F.when(late_count == 0, "kept")
        .when(late_count == F.col("event_no"), "inserted")
        .otherwise("updated")
    )
    return gold.table.read().select(
        "window_start", "device_id", *METRIC_COLUMNS, action.alias("merge_action")
    )


def sensor_gold_cluster_time_device(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> DataFrame:
    """Cluster the gold table by window and device, and return each row with its data file path."""
    gold = GoldTable.open(create_scratch_database(spark, "gold"))
    gold.backfill(sensor_enriched_history(spark, data_dir))
    gold.compact(min_files=min_files, full=True)
    return gold.table.read().select(
        *WINDOW_KEY, "mean_temp", "event_no", F.input_file_name().alias("file_id")
    )
