"""Validation filters and alert conditions for readings, shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numbers import is_finite
from emberlake.functions.times import DAY, MINUTE, period_start, seconds_between


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a finite temperature, which are safe to aggregate."""
    return readings.filter(is_finite("temperature"))


def filter_identifiable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device ID and event time."""
    return readings.filter(
        F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID, an event time and a finite temperature."""
    return filter_finite_readings(filter_identifiable_readings(readings))


def filter_by_clock_skew(
    readings: DataFrame, max_clock_skew_seconds: int = 7 * DAY
) -> DataFrame:
    """Keep valid readings whose event time is within ``max_clock_skew_seconds`` of their arrival time."""
    return filter_valid_readings(readings).filter(
        F.abs(seconds_between("event_ts", "arrival_ts")) <= max_clock_skew_seconds
    )


def drop_future_readings(
    readings: DataFrame, max_lead_seconds: int | None
) -> DataFrame:
    """Drop readings timestamped more than ``max_lead_seconds`` after their arrival. ``None`` disables the filter.

    A single such reading would advance the watermark and make other devices' readings late. Dropped
    rows are counted in the observed metric ``dated_ahead`` in the query progress.
    """
    if max_lead_seconds is None:
        return readings
    is_future = F.coalesce(
        seconds_between("arrival_ts", "event_ts") > max_lead_seconds, F.lit(False)
    )
    return readings.observe(
        "clocks", F.count_if(is_future).alias("dated_ahead")
    ).filter(~is_future)


def select_measurements(readings: DataFrame) -> DataFrame:
    """Select valid readings without their arrival time, so that redelivered readings are exact duplicates."""
    return filter_valid_readings(readings).select(
        "device_id", "event_ts", "temperature"
    )


def compute_minute_means(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings into ``event_no`` and ``mean_temp`` per device and minute (``window_start``)."""
    minute = period_start("event_ts", MINUTE).alias("window_start")
    return (
        filter_valid_readings(readings)
        .groupBy("device_id", minute)
        .agg(F.count("*").alias("event_no"), F.avg("temperature").alias("mean_temp"))
    )


def is_too_hot() -> Column:
    """Check whether the temperature is strictly above the upper limit. True for NaN; null if the limit is null."""
    return F.col("temperature") > F.col("max_accept_temp")


def is_too_cold() -> Column:
    """Check whether the temperature is strictly below the lower limit. Null if the limit is null."""
    return F.col("temperature") < F.col("min_accept_temp")


def is_alert() -> Column:
    """Check whether the temperature is outside the accepted range. Never null: null limits are ignored."""
    return F.coalesce(is_too_hot() | is_too_cold(), F.lit(False))


def alert_side() -> Column:
    """Return the alert direction, ``high`` or ``low``, or null within the accepted range."""
    return F.when(is_too_hot(), "high").when(is_too_cold(), "low")


def alert_share() -> Column:
    """Return the alert rate, ``alert_no`` divided by ``event_no``."""
    return F.try_divide("alert_no", "event_no").alias("alert_share")
