"""Fleet-wide reports: aggregates by location, city and manufacturer, and outliers by sensor type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.times import HOUR, MINUTE, period_start
from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.operators.ranking import exact_quantiles
from emberlake.operators.sessions import aggregate_partial_sessions
from emberlake.plans.sensors.readings import (
    filter_finite_readings,
    is_alert,
    filter_valid_readings,
)
from emberlake.plans.sensors.register import Register
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize

MIN_PEER_SPREAD = 1e-6


def aggregate_hourly_by_location(readings: DataFrame, registry: Register) -> DataFrame:
    """Aggregate temperatures and alerts per location and UTC hour, including the device with the most alerts."""
    hour = period_start("event_ts", HOUR).alias("hour_start")
    device_stats = (
        registry.with_type(filter_valid_readings(readings))
        .groupBy("device_id", "l_id", hour)
        .agg(*_partial_aggregates())
    )
    alert_sort_key = F.when(
        F.col("alert_no") > 0, F.struct(-F.col("alert_no"), "device_id")
    )
    hourly_stats = device_stats.groupBy("l_id", "hour_start").agg(
        F.count("*").alias("device_count"),
        *_final_aggregates(),
        F.max("max_temp").alias("max_temp"),
        F.min_by("device_id", alert_sort_key).alias("worst_device"),
    )
    return registry.with_location(hourly_stats).select(
        "l_id",
        "hour_start",
        "name",
        "city",
        "latitude",
        "longitude",
        *hourly_stats.columns[2:],
    )


def fleet_rollup(readings: DataFrame, registry: Register) -> DataFrame:
    """Compute alert rates over a cube of city and manufacturer; ``grouped_by`` labels the grouping set."""
    device_stats = (
        registry.with_type(filter_finite_readings(readings))
        .groupBy("device_id", "l_id", "manufacturer")
        .agg(*_partial_aggregates())
    )
    grouping_label = F.lit(["both", "city", "manufacturer", "total"])[
        F.grouping_id().cast("int")
    ]
    grouped = registry.with_location(device_stats).cube("city", "manufacturer")
    totals = grouped.agg(
        grouping_label.alias("grouped_by"),
        F.count("*").alias("device_count"),
        *_final_aggregates(),
    )
    return totals.select("grouped_by", *totals.drop("grouped_by").columns)


def sessionize_machine_runs(
    readings: DataFrame, registry: Register, gap_seconds: int = 3 * MINUTE
) -> DataFrame:
    """Sessionize readings by location, starting a new session after ``gap_seconds`` of inactivity.

    Sensors report while their machine is running, so each session summarizes one production run.
    """
    located_readings = registry.with_type(filter_valid_readings(readings)).filter(
        F.col("l_id").isNotNull()
    )
    partial_sessions = aggregate_partial_sessions(
        located_readings,
        "l_id",
        "event_ts",
        gap_seconds,
        by=["device_id"],
        measures=_partial_aggregates(),
    )
    return partial_sessions.groupBy("l_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"),
        F.count_distinct("device_id").alias("device_count"),
        *_final_aggregates(),
        F.max("max_temp").alias("max_temp"),
    )


def detect_outlier_devices(
    readings: DataFrame, sensors: DataFrame, mad_threshold: float = 5.0
) -> DataFrame:
    """Flag devices whose mean temperature is an outlier for their type, using median absolute deviation (MAD).

    Medians are used because, unlike means, they are robust to the outliers being detected.
    """
    device_means = filter_finite_readings(readings).groupBy("device_id")
    device_means = device_means.agg(
        F.count("*").alias("event_no"), F.avg("temperature").alias("mean_temp")
    )
    device_types = sensors.select("device_id", "s_st_id").filter(
        F.col("s_st_id").isNotNull()
    )
    device_stats = materialize(device_types.join(device_means, "device_id"))

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_quantiles(df, "s_st_id", value_col, {output_col: 0.5}).drop(
            "value_count"
        )
        return lookup(df, materialize_unless_small(medians), "s_st_id")

    deviation = F.col("mean_temp") - F.col("peer_median")
    mad = F.col("peer_spread")
    device_deviations = with_median(
        device_stats, "mean_temp", "peer_median"
    ).withColumn("distance", F.abs(deviation))
    is_outlier = (mad > 0) & (F.col("distance") > mad_threshold * mad)
    return (
        with_median(device_deviations, "distance", "peer_spread")
        .withColumn("peer_spread", F.when(mad < MIN_PEER_SPREAD, 0.0).otherwise(mad))
        .withColumn(
            "verdict",
            F.when(~is_outlier, "normal").when(deviation > 0, "hot").otherwise("cold"),
        )
        .select(*device_stats.columns, "peer_median", "peer_spread", "verdict")
    )


def _partial_aggregates() -> list[Column]:
    """Return partial aggregates for readings joined to their type. Grouping by device makes device counts cheap."""
    return [
        F.count("*").alias("event_no"),
        F.count_if(is_alert()).alias("alert_no"),
        F.sum("temperature").alias("temp_sum"),
        F.max("temperature").alias("max_temp"),
    ]


def _final_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates into totals, alert rate and mean temperature."""
    return [
        F.sum("event_no").alias("event_no"),
        F.sum("alert_no").alias("alert_no"),
        (F.sum("alert_no") / F.sum("event_no")).alias("alert_share"),
        (F.sum("temp_sum") / F.sum("event_no")).alias("mean_temp"),
    ]


def sensor_location_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly temperature, alert rate and top alerting device per location for the plant map."""
    return aggregate_hourly_by_location(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert rates by city and manufacturer, with subtotals and a grand total."""
    return fleet_rollup(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_machine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperatures and alerts for each location's production runs, to help trace a faulty batch."""
    return sessionize_machine_runs(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_hot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors that run much hotter or colder than others of the same type."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return detect_outlier_devices(readings, read_landed(spark, data_dir, "sensors"))
