"""Per-device health analysis: alert episodes, reporting gaps, stuck values, spikes and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    period_start,
    seconds_between,
)
from emberlake.operators.blocks import with_overlapping_blocks, with_sortable_blocks
from emberlake.operators.fitting import fit_trend
from emberlake.operators.rolling import with_trailing_moments
from emberlake.operators.runs import collapse_runs
from emberlake.plans.sensors.readings import (
    alert_side,
    select_measurements,
    compute_minute_means,
    filter_by_clock_skew,
)
from emberlake.plans.sensors.register import Register
from emberlake.sources.landed import read_landed


def detect_alert_episodes(
    readings: DataFrame, registry: Register, max_gap_seconds: int = 300
) -> DataFrame:
    """Group consecutive readings that breach the same threshold into episodes with a peak temperature."""
    blocks_df = with_sortable_blocks(
        select_measurements(readings), "device_id", "event_ts", then_by=["temperature"]
    )
    episodes_df = collapse_runs(
        registry.with_type(blocks_df).withColumn("side", alert_side()),
        "device_id",
        "event_ts",
        "side",
        then_by=["temperature"],
        max_gap_seconds=max_gap_seconds,
        extremes_of="temperature",
    )
    peak = F.when(F.col("side") == "high", F.col("highest")).otherwise(F.col("lowest"))
    return episodes_df.select(
        "device_id",
        "side",
        "start_ts",
        "end_ts",
        F.col("length").alias("event_no"),
        peak.alias("peak_temp"),
    )


def detect_stuck_values(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of identical temperatures. Resent readings are deduplicated to avoid false positives."""
    runs_df = collapse_runs(
        with_sortable_blocks(
            select_measurements(readings),
            "device_id",
            "event_ts",
            then_by=["temperature"],
        ),
        "device_id",
        "event_ts",
        "temperature",
        then_by=["temperature"],
        min_length=min_readings,
    )
    return runs_df.select(
        "device_id",
        "start_ts",
        "end_ts",
        "temperature",
        F.col("length").alias("event_no"),
    )


def detect_spikes(
    readings: DataFrame,
    baseline_seconds: int = 300,
    min_baseline_readings: int = 5,
    num_stddevs: float = 4.0,
    margin_degrees: float = 1.0,
) -> DataFrame:
    """Return readings that deviate from their device's rolling mean by more than a threshold.

    The threshold is ``margin_degrees`` plus ``num_stddevs`` rolling standard deviations.
    """
    rolling_stats_df = with_trailing_moments(
        select_measurements(readings),
        "device_id",
        "event_ts",
        "temperature",
        baseline_seconds,
    )
    deviation = F.abs(F.col("temperature") - F.col("trailing_mean"))
    threshold = margin_degrees + num_stddevs * F.col("trailing_stddev")
    return (
        rolling_stats_df.filter(
            (F.col("trailing_count") >= min_baseline_readings) & (deviation > threshold)
        )
        .withColumnsRenamed(
            {"trailing_count": "baseline_count", "trailing_mean": "baseline_mean"}
        )
        .drop("trailing_stddev")
    )


def compute_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Compute each device's last arrival, longest reporting gap and active minutes, by arrival time.

    Gaps are computed within time blocks and then between blocks. This limits skew: the final task
    for a high-volume device receives only one row per block.
    """
    arrivals_df = readings.filter(F.col("device_id").isNotNull()).select(
        "device_id", F.col("arrival_ts").alias("first")
    )
    initial_interval_cols = {
        "last": F.col("first"),
        "gap": F.lit(0.0),
        "minutes": F.lit(1),
    }
    blocks_df = _merge_intervals(
        with_sortable_blocks(arrivals_df, "device_id", "first").withColumns(
            initial_interval_cols
        ),
        "device_id",
        "block",
    )
    return _merge_intervals(blocks_df, "device_id").select(
        "device_id",
        F.col("last").alias("last_arrival"),
        F.nullifzero("gap").alias("longest_gap_seconds"),
        F.col("minutes").alias("active_minutes"),
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge arrival intervals (``first`` to ``last``) per key, tracking the longest gap and active minutes."""
    previous_end = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    shares_minute = F.col("previous") >= period_start("first", MINUTE)
    return (
        intervals.withColumn("previous", previous_end)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(F.greatest("gap", seconds_between("previous", "first"))).alias("gap"),
            (F.sum("minutes") - F.count_if(shares_minute)).alias("minutes"),
        )
    )


def classify_device_activity(
    readings: DataFrame, sensors: DataFrame, silence_seconds: int = DAY
) -> DataFrame:
    """Classify each registered device as ``active``, ``silent`` or ``never`` (no readings received)."""
    latest_arrival = readings.agg(F.max("arrival_ts")).scalar()
    status = (
        F.when(F.col("last_arrival").isNull(), "never")
        .when(add_seconds("last_arrival", silence_seconds) < latest_arrival, "silent")
        .otherwise("active")
    )
    devices_df = sensors.select("device_id", "l_id").join(
        compute_reporting_gaps(readings), "device_id", "left"
    )
    return devices_df.fillna(0, ["active_minutes"]).withColumn("status", status)


def interpolate_minute_series(
    readings: DataFrame, max_filled_minutes: int = 5
) -> DataFrame:
    """Return per-minute mean temperatures for each device, filling short gaps by linear interpolation."""
    lookahead_seconds = (max_filled_minutes + 1) * MINUTE
    daily_blocks_df = with_overlapping_blocks(
        compute_minute_means(readings),
        "window_start",
        DAY,
        look_ahead=lookahead_seconds,
    )
    ordered_window = Window.partitionBy("device_id", "block").orderBy("window_start")
    seconds_to_next = seconds_between(
        "window_start", F.lead("window_start").over(ordered_window)
    )
    spans_df = daily_blocks_df.withColumns(
        {
            "span": F.when(
                seconds_to_next <= lookahead_seconds,
                (seconds_to_next / MINUTE).cast("int"),
            ).otherwise(1),
            "rise": F.lead("mean_temp").over(ordered_window) - F.col("mean_temp"),
        }
    ).filter("is_own")

    step = F.col("step")
    is_interpolated = F.col("step") > 0
    temp_offset = F.when(
        is_interpolated, F.col("rise") * step / F.col("span")
    ).otherwise(0)
    return spans_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "device_id",
        add_seconds("window_start", step * MINUTE).alias("window_start"),
        F.when(is_interpolated, 0).otherwise(F.col("event_no")).alias("event_no"),
        (F.col("mean_temp") + temp_offset).alias("mean_temp"),
        is_interpolated.alias("filled"),
    )


def compute_drift_trends(
    readings: DataFrame, min_readings: int = 10, min_span_seconds: int = HOUR
) -> DataFrame:
    """Fit a least-squares temperature trend per device, excluding readings with excessive clock skew."""
    return (
        fit_trend(
            filter_by_clock_skew(readings), "device_id", "event_ts", "temperature"
        )
        .filter(
            (F.col("value_count") >= min_readings)
            & (F.col("span_seconds") >= min_span_seconds)
        )
        .select(
            "device_id",
            F.col("value_count").alias("event_no"),
            "slope_per_day",
            "fitted_last",
            "rmse",
        )
    )


def sensor_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-range readings into episodes with a start, end and peak temperature."""
    return detect_alert_episodes(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck on a constant value, which threshold alerts would miss."""
    return detect_stuck_values(read_landed(spark, data_dir, "sensor_readings"))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes relative to each device's previous five minutes, even within the accepted range."""
    return detect_spikes(read_landed(spark, data_dir, "sensor_readings"))


def sensor_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity status and longest reporting gap of each registered device."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return classify_device_activity(readings, read_landed(spark, data_dir, "sensors"))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to a per-minute time series for charts."""
    return interpolate_minute_series(read_landed(spark, data_dir, "sensor_readings"))


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's temperature trend to identify sensors that need calibration."""
    return compute_drift_trends(read_landed(spark, data_dir, "sensor_readings"))
