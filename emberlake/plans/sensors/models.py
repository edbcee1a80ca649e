"""Spark MLlib models for device clustering and alert forecasting."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.numbers import clamp
from emberlake.functions.times import DAY, HOUR, MINUTE, add_seconds, period_start
from emberlake.operators.blocks import with_overlapping_blocks
from emberlake.operators.fitting import standard_scores
from emberlake.plans.sensors.readings import (
    filter_finite_readings,
    is_alert,
    filter_valid_readings,
)
from emberlake.plans.sensors.register import Register
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize

FORECAST_FROM = datetime(2025, 3, 5, tzinfo=timezone.utc)
RECENT_MINUTES = 5

# Knots for the piecewise-linear margin features, as signed distances in degrees from the nearest threshold.
_MARGIN_KNOTS = (-50.0, -25.0, -10.0, 0.0, 20.0)


def cluster_devices_by_behaviour(
    readings: DataFrame, num_clusters: int = 5, min_readings: int = 10, seed: int = 1
) -> DataFrame:
    """Cluster devices with k-means on the z-scores of their temperature mean and standard deviation."""
    device_stats_df = materialize(
        filter_finite_readings(readings)
        .filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("event_no"),
            F.avg("temperature").alias("mean_temp"),
            F.stddev_pop("temperature").alias("sd_temp"),
        )
        .filter(F.col("event_no") >= min_readings)
    )
    if device_stats_df.isEmpty():
        return device_stats_df.withColumn("cluster_id", F.lit(0))

    z_scores = standard_scores(device_stats_df, ["mean_temp", "sd_temp"])
    features_df = device_stats_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_forecast_examples(readings: DataFrame, registry: Register) -> DataFrame:
    """Build features and a label for each device and minute that has readings.

    The label ``alert_next`` is null if the next minute has no readings. ``features`` summarises the
    device's readings from one hour before the start of the day through the current minute.
    """
    temperature = F.col("temperature")
    threshold_distance = F.greatest(
        temperature - F.col("max_accept_temp"), F.col("min_accept_temp") - temperature
    )
    margin = clamp(threshold_distance, _MARGIN_KNOTS[0], _MARGIN_KNOTS[-1])
    minute_stats_df = (
        registry.with_type(filter_valid_readings(readings))
        .groupBy("device_id", period_start("event_ts", MINUTE).alias("window_start"))
        .agg(
            F.bool_or(is_alert()).alias("alert_now"),
            F.count("*").alias("event_no"),
            F.avg(margin).alias("margin"),
            F.max(margin).alias("worst_margin"),
        )
    )

    ordered_window = Window.partitionBy("device_id", "block").orderBy("window_start")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = ordered_window.rowsBetween(1 - RECENT_MINUTES, Window.currentRow)
    alert_indicator = F.col("alert_now").cast("double")
    features = [
        alert_indicator,
        F.avg(alert_indicator).over(rolling_window),
        F.log(
            (F.sum(alert_indicator).over(cumulative_window) + 0.5)
            / (F.sum(1 - alert_indicator).over(cumulative_window) + 0.5)
        ),
        F.log(F.avg("event_no").over(rolling_window)),
        F.avg("worst_margin").over(cumulative_window),
        F.avg("margin").over(rolling_window),
        *(clamp(F.col("margin"), low, high) for low, high in pairwise(_MARGIN_KNOTS)),
    ]
    has_next_minute = F.lead("window_start").over(ordered_window) == add_seconds(
        "window_start", MINUTE
    )
    label = F.when(has_next_minute, F.lead("alert_now").over(ordered_window))
    return (
        with_overlapping_blocks(
            minute_stats_df, "window_start", DAY, look_back=HOUR, look_ahead=MINUTE
        )
        .withColumns({"alert_next": label, "features": F.array(*features)})
        .filter("is_own")
        .select("device_id", "window_start", "alert_now", "alert_next", "features")
    )


def fit_alert_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to predict ``alert_next``. The model supports standard MLlib persistence."""
    training_df = examples.select(
        array_to_vector("features").alias("features"),
        F.col("alert_next").cast("double").alias("label"),
    )
    return LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(training_df)


def with_alert_probability(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add the ``probability`` of an alert in each example's next minute.

    Scoring uses a column expression built from the coefficients. ``model.transform`` would send the
    model to every task along with its training summary and session, and a session cannot be serialised
    once it has used an ``Observation``.
    """
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def backtest_alert_forecast(
    readings: DataFrame, registry: Register, forecast_from: datetime
) -> DataFrame:
    """Backtest the alert model, returning forecasts and actual outcomes from ``forecast_from`` onwards.

    The model is trained only on examples whose label was known by that cutoff. If there are none,
    the forecast falls back to the current alert state.
    """
    examples = materialize(
        build_forecast_examples(readings, registry).filter(
            F.col("alert_next").isNotNull()
        )
    )
    training_df = examples.filter(
        add_seconds("window_start", 2 * MINUTE) <= F.lit(forecast_from)
    )
    test_df = examples.filter(F.col("window_start") >= F.lit(forecast_from))
    if training_df.isEmpty():
        predictions_df = test_df.withColumn(
            "probability", F.col("alert_now").cast("double")
        )
    else:
        predictions_df = with_alert_probability(test_df, fit_alert_model(training_df))
    return predictions_df.drop("features")


def sensor_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters to separate hot, cold and noisy sensors from normal ones."""
    return cluster_devices_by_behaviour(read_landed(spark, data_dir, "sensor_readings"))


def sensor_alert_forecast(
    spark: SparkSession, data_dir: str, forecast_from: datetime = FORECAST_FROM
) -> DataFrame:
    """Return each device's next-minute alert probabilities alongside the actual outcomes."""
    readings = read_landed(spark, data_dir, "sensor_readings")
    return backtest_alert_forecast(
        readings, Register.read(spark, data_dir), forecast_from
    )
