"""Peer comparison: sensors at one location measure the same process, so divergence suggests a fault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.times import DAY, period_number
from emberlake.operators.fitting import fit_step
from emberlake.operators.joins import lookup, lookup_chain, materialize_unless_small
from emberlake.plans.sensors.readings import compute_minute_means
from emberlake.sources.landed import read_landed

MIN_SHARED_MINUTES = 10
MIN_TEMPERATURE_SPAN = 1e-6
TILE_DEVICES = 128


def with_peer_offsets(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each device's per-minute means with the peer mean (``peer_temp``) and the ``offset`` from it.

    Peers are the other devices at the same location. Their leave-one-out mean is derived from the location
    total, so the cost is linear in the number of devices. Minutes with no reporting peers are dropped.
    """
    minute_means = lookup(
        materialize_unless_small(compute_minute_means(readings)),
        _get_device_locations(sensors),
        "device_id",
    )
    location_totals = minute_means.groupBy("l_id", "window_start").agg(
        F.sum("mean_temp").alias("total"), (F.count("*") - 1).alias("peers")
    )
    return (
        lookup(
            minute_means, location_totals.filter("peers > 0"), ["l_id", "window_start"]
        )
        .withColumn("peer_temp", (F.col("total") - F.col("mean_temp")) / F.col("peers"))
        .withColumn("offset", F.col("mean_temp") - F.col("peer_temp"))
        .drop("total", "peers")
    )


def detect_level_shifts(
    readings: DataFrame,
    sensors: DataFrame,
    min_degrees: float = 5.0,
    min_explained_share: float = 0.5,
) -> DataFrame:
    """Return devices whose peer offset fits a single step change, with the hour-aligned change point.

    Process changes affect all sensors at a location equally, so they are not reported.
    """
    step_fits = fit_step(
        with_peer_offsets(readings, sensors), "device_id", "window_start", "offset"
    )
    is_large_shift = F.abs(F.col("mean_after") - F.col("mean_before")) >= min_degrees
    level_shifts = step_fits.filter(
        is_large_shift & (F.col("explained_share") >= min_explained_share)
    )
    return level_shifts.withColumnsRenamed(
        {"mean_before": "offset_before", "mean_after": "offset_after"}
    )


def compute_peer_agreement(
    readings: DataFrame, sensors: DataFrame, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Compute each device's average offset from the peer mean and its correlation with that mean.

    Prefer this to ``pair_correlations`` for all but small locations.
    """
    return (
        with_peer_offsets(readings, sensors)
        .groupBy("l_id", "device_id")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.avg("offset").alias("mean_offset"),
            _safe_correlation("mean_temp", "peer_temp").alias("correlation"),
        )
        .filter(F.col("shared_minutes") >= min_minutes)
    )


def pair_correlations(
    readings: DataFrame,
    sensors: DataFrame,
    min_minutes: int = MIN_SHARED_MINUTES,
    tile_devices: int = TILE_DEVICES,
) -> DataFrame:
    """Correlate per-minute means for device pairs that share a location and at least ``min_minutes`` minutes.

    Returns one row per pair. A location's devices are hashed into groups of about ``tile_devices``.
    The data is partitioned into tiles, one per group pair and day, which bounds the work per task
    regardless of location size or history length. Devices are paired only for minutes in which both
    reported, and pairs are pre-aggregated within the partition, so only their partial moments are shuffled.
    """
    device_locations = _get_device_locations(sensors)
    group_counts = device_locations.groupBy("l_id").agg(
        F.ceil(F.count("*") / tile_devices).alias("groups")
    )
    device_group = F.pmod(F.xxhash64("device_id"), "groups")
    device_mean = F.struct("device_id", "mean_temp")
    tile_keys = ["l_id", "lower_group", "upper_group", "day"]
    tile_minutes = (
        lookup_chain(
            compute_minute_means(readings),
            {"device_id": device_locations, "l_id": group_counts},
        )
        .withColumn("other_group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .withColumn("lower_group", F.least(device_group, "other_group"))
        .withColumn("upper_group", F.greatest(device_group, "other_group"))
        .withColumn("day", period_number("window_start", DAY))
        .repartition(*tile_keys)
        .groupBy(*tile_keys, "window_start")
        .agg(
            F.collect_list(
                F.when(device_group == F.col("lower_group"), device_mean)
            ).alias("lower"),
            F.collect_list(
                F.when(device_group == F.col("upper_group"), device_mean)
            ).alias("upper"),
        )
    )
    device_pairs = (
        tile_minutes.withColumn("lower", F.explode("lower"))
        .withColumn("upper", F.explode("upper"))
        .filter("lower_group < upper_group OR lower.device_id < upper.device_id")
        .select(
            "l_id",
            F.least("lower", "upper").alias("a"),
            F.greatest("lower", "upper").alias("b"),
        )
    )
    return (
        device_pairs.groupBy(
            "l_id",
            F.col("a.device_id").alias("device_a"),
            F.col("b.device_id").alias("device_b"),
        )
        .agg(
            F.count("*").alias("shared_minutes"),
            F.avg("a.mean_temp").alias("mean_a"),
            F.avg("b.mean_temp").alias("mean_b"),
            _safe_correlation("a.mean_temp", "b.mean_temp").alias("correlation"),
        )
        .filter(F.col("shared_minutes") >= min_minutes)
    )


def _get_device_locations(sensors: DataFrame) -> DataFrame:
    return sensors.select("device_id", "l_id").filter(F.col("l_id").isNotNull())


def _safe_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either series is near-constant (``corr`` could divide by zero)."""
    min_span = F.least(F.max(x_col) - F.min(x_col), F.max(y_col) - F.min(y_col))
    coefficient = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.when(min_span >= MIN_TEMPERATURE_SPAN, coefficient)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when sensors shifted level relative to their peers, for matching against maintenance or damage."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return detect_level_shifts(readings, read_landed(spark, data_dir, "sensors"))


def sensor_peer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's correlation with, and mean offset from, the other sensors at its location."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return compute_peer_agreement(readings, read_landed(spark, data_dir, "sensors"))


def sensor_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise sensor correlations per location, to distinguish process changes from sensor anomalies."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return pair_correlations(readings, read_landed(spark, data_dir, "sensors"))
