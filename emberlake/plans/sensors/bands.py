"""Acceptance bands: the range in which 98 percent of a healthy sensor's readings lie."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.times import utc_date
from emberlake.operators.fitting import clipped_moments
from emberlake.operators.ranking import exact_quantiles
from emberlake.plans.sensors.readings import (
    filter_finite_readings,
    is_too_cold,
    is_too_hot,
    filter_valid_readings,
)
from emberlake.plans.sensors.register import Register
from emberlake.sources.landed import read_landed

# A healthy sensor's temperature distribution per the plant design, and the probability in each tail.
NOMINAL_TEMPERATURE = NormalDist(mu=90, sigma=20)
TAIL_PROBABILITY = 0.01


def with_nominal_band(
    df: DataFrame, distribution: NormalDist = NOMINAL_TEMPERATURE
) -> DataFrame:
    """Set ``min_accept_temp`` and ``max_accept_temp`` to the tail quantiles of a normal distribution."""
    lower = distribution.inv_cdf(TAIL_PROBABILITY)
    upper = distribution.inv_cdf(1 - TAIL_PROBABILITY)
    return df.withColumns(
        {"min_accept_temp": F.lit(lower), "max_accept_temp": F.lit(upper)}
    )


def nominal_band_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    distribution: NormalDist = NOMINAL_TEMPERATURE,
) -> DataFrame:
    """Count the readings below and above the nominal band for every registered device."""
    counts = (
        with_nominal_band(readings, distribution)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("event_no"),
            F.count_if(is_too_cold()).alias("low_alerts"),
            F.count_if(is_too_hot()).alias("high_alerts"),
        )
    )
    devices = with_nominal_band(sensors.select("device_id"), distribution).join(
        counts, "device_id", "left"
    )
    alert_rate = F.try_divide(F.col("low_alerts") + F.col("high_alerts"), "event_no")
    return devices.fillna(0, ["event_no", "low_alerts", "high_alerts"]).withColumn(
        "alert_share", alert_rate
    )


def quantile_bands(
    readings: DataFrame, registry: Register, tail_prob: float = TAIL_PROBABILITY
) -> DataFrame:
    """Compute each sensor type's band from exact quantiles. Bounds are null for types with no readings."""
    quantiles = {"fitted_min": tail_prob, "fitted_max": 1 - tail_prob}
    bands = exact_quantiles(
        registry.with_type(filter_finite_readings(readings)),
        "st_id",
        "temperature",
        quantiles,
    )
    return registry.sensor_types.join(bands, "st_id", "left").select(
        "st_id",
        "sensor_type",
        F.zeroifnull("value_count").alias("event_no"),
        *quantiles,
    )


def clipped_bands(
    readings: DataFrame,
    registry: Register,
    sigmas: float = 3.0,
    max_iterations: int = 15,
    tail_prob: float = TAIL_PROBABILITY,
) -> DataFrame:
    """Compute each sensor type's band from a normal fit, sigma-clipping spikes and saturated readings."""
    moments = clipped_moments(
        registry.with_type(filter_finite_readings(readings)),
        "st_id",
        "temperature",
        sigmas,
        max_iterations,
    )
    half_width = F.col("stddev") * NormalDist().inv_cdf(1 - tail_prob)
    return moments.select(
        "st_id",
        F.col("value_count").alias("event_no"),
        F.col("kept_count").alias("kept_no"),
        F.col("passes").alias("rounds"),
        F.col("mean").alias("mean_temp"),
        (F.col("mean") - half_width).alias("fitted_min"),
        (F.col("mean") + half_width).alias("fitted_max"),
    )


def daily_bands(
    readings: DataFrame, registry: Register, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the daily p1, p50 and p99 per sensor type, with relative rank error at most ``1 / accuracy``."""
    grouped = registry.with_type(filter_valid_readings(readings)).groupBy(
        "st_id", utc_date("event_ts").alias("event_date")
    )
    quantiles = F.percentile_approx("temperature", [0.01, 0.5, 0.99], accuracy)
    return grouped.agg(
        F.count("*").alias("event_no"),
        quantiles[0].alias("p01"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p99"),
    )


def sensor_nominal_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered device against the nominal band; a healthy device has a 2 percent alert rate."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return nominal_band_alerts(readings, read_landed(spark, data_dir, "sensors"))


def sensor_band_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor type's band from the exact 1st and 99th percentiles of its readings."""
    return quantile_bands(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_band_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor type's band from historical readings, removing outliers by iterative sigma clipping."""
    return clipped_bands(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor type's daily band and median, using quantile sketches to avoid a sort."""
    return daily_bands(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )
