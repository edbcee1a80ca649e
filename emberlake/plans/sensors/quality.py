"""Data quality reports on where and why records are dropped between the message bus and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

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
from emberlake.operators.blocks import with_sortable_blocks
from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.operators.rolling import with_preceding_aggregates
from emberlake.operators.runs import collapse_runs
from emberlake.plans.sensors.gold import MINUTE_WINDOWS, Windowing
from emberlake.plans.sensors.messages import decode, is_fault, raw_temperature
from emberlake.plans.sensors.register import Register
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize

CANDIDATE_DELAYS = (0, 60, 300, 900, 3600, 86400)


def count_errors_by_reason(messages: DataFrame) -> DataFrame:
    """Count rejected messages per gateway and reason, with their share of the gateway's total messages."""
    decoded = decode(messages).withColumn("raw", F.when(is_fault(), raw_temperature()))
    reason = (
        F.when(~is_fault(), None)
        .when(F.zeroifnull(F.length("data")) == 0, "empty")
        .when(F.col("raw").isNull(), "not_object")
        .when(F.col("raw.temperature").isNull(), "no_temperature")
        .when(F.col("raw.temperature") == "ERROR", "sensor_error")
        .otherwise("wrong_type")
    )
    counts = decoded.groupBy("partition_key", reason.alias("reason")).agg(
        F.count("*").alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("partition_key")
    )
    return counts.select(
        "partition_key",
        "reason",
        "messages",
        share.alias("gateway_share"),
        "first_arrival",
        "last_arrival",
    ).filter(F.col("reason").isNotNull())


def compute_fault_rates(messages: DataFrame, registry: Register) -> DataFrame:
    """Compute each device's fault rate and longest run of consecutive faulty messages in arrival order."""
    fault_flags = materialize(
        decode(messages)
        .filter(F.col("device_id").isNotNull())
        .select(
            "device_id",
            "arrival_ts",
            "shard_id",
            "sequence_number",
            is_fault().alias("is_fault"),
        )
    )
    flags_with_blocks = with_sortable_blocks(
        fault_flags, "device_id", "arrival_ts", then_by=["shard_id", "sequence_number"]
    )
    runs = collapse_runs(
        flags_with_blocks,
        "device_id",
        "arrival_ts",
        "is_fault",
        then_by=["shard_id", "sequence_number"],
    )
    fault_run_length = F.when(F.col("is_fault"), F.col("length")).otherwise(0)
    device_stats = runs.groupBy("device_id").agg(
        F.sum("length").alias("messages"),
        F.sum(fault_run_length).alias("faults"),
        (F.sum(fault_run_length) / F.sum("length")).alias("fault_share"),
        F.max(fault_run_length).alias("longest_fault_run"),
    )
    return registry.with_type(device_stats, "left").select(
        "device_id", "manufacturer", *device_stats.columns[1:]
    )


def find_unmatched_devices(readings: DataFrame, registry: Register) -> DataFrame:
    """Return devices whose readings are dropped during enrichment, with the reason the registry lookup fails."""
    device_stats = readings.groupBy("device_id").agg(
        F.count("*").alias("lost_readings"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    unmatched = registry.with_mismatch(device_stats).filter(
        F.col("mismatch").isNotNull()
    )
    return unmatched.select(
        "device_id", F.col("mismatch").alias("reason"), *device_stats.columns[1:]
    )


def count_message_outcomes(
    messages: DataFrame, registry: Register, window_config: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Count messages per arrival hour and outcome: dropped (by reason), in an open window, or in gold."""
    drop_reason = F.coalesce(
        F.when(is_fault(), "rejected"),
        "mismatch",
        F.when(F.col("event_ts").isNull(), "no_time"),
    )
    classified = registry.with_mismatch(decode(messages)).withColumn(
        "loss", drop_reason
    )
    valid_event_ts = F.when(F.col("loss").isNull(), F.col("event_ts"))
    window_counts = materialize(
        classified.groupBy(
            period_start("arrival_ts", HOUR).alias("hour_start"),
            "loss",
            period_start(valid_event_ts, window_config.seconds).alias("window_start"),
        ).agg(F.count("*").alias("messages"), F.max(valid_event_ts).alias("newest_ts"))
    )

    closes_at = add_seconds(
        "window_start", window_config.seconds + window_config.lateness_seconds
    )
    is_closed = closes_at <= window_counts.agg(F.max("newest_ts")).scalar()
    outcomes = window_counts.withColumn(
        "fate", F.coalesce("loss", F.when(is_closed, "gold").otherwise("open_window"))
    )
    return outcomes.groupBy("hour_start", "fate").agg(
        F.sum("messages").alias("messages")
    )


def hourly_row_counts(**datasets: DataFrame) -> DataFrame:
    """Count rows per UTC hour of ``event_ts``, with one column for each named dataset of readings.

    Differing counts indicate missing or duplicate rows. Rows with a null timestamp form a single group.
    """
    hour = period_start("event_ts", HOUR).alias("hour_start")
    labelled = (
        df.select(hour, F.lit(name).alias("copy")) for name, df in datasets.items()
    )
    grouped_by_hour = reduce(DataFrame.unionByName, labelled).groupBy("hour_start")
    return grouped_by_hour.agg(
        *(F.count_if(F.col("copy") == name).alias(name) for name in datasets)
    )


def detect_clock_errors(
    readings: DataFrame, max_lead_seconds: int = MINUTE, max_lag_seconds: int = 7 * DAY
) -> DataFrame:
    """Return devices with event times that are null, or too far ahead of or behind the arrival time.

    A clock that runs ahead is the most harmful: it advances the watermark, causing other devices'
    readings to be dropped as late.
    """
    lead_seconds = seconds_between("arrival_ts", "event_ts")
    return (
        readings.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("event_no"),
            F.count_if(lead_seconds > max_lead_seconds).alias("ahead_no"),
            F.count_if(-lead_seconds > max_lag_seconds).alias("reset_no"),
            F.count_if(F.col("event_ts").isNull()).alias("undated_no"),
            F.max(F.when(lead_seconds > max_lead_seconds, lead_seconds)).alias(
                "greatest_lead_seconds"
            ),
        )
        .filter("ahead_no + reset_no + undated_no > 0")
    )


def estimate_late_data_loss(
    readings: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    batch_seconds: int = MINUTE,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Estimate how many readings each watermark delay would drop, simulating micro-batches by arrival time.

    A reading is dropped when its window end plus the delay is at or before the maximum event time of
    all earlier batches. All delays are evaluated in a single pass.
    """
    timestamped = readings.filter(F.col("event_ts").isNotNull())
    timestamped = timestamped.withColumn(
        "batch", period_start("arrival_ts", batch_seconds)
    )
    batches = timestamped.groupBy("batch").agg(F.max("event_ts").alias("newest_ts"))
    prior_max_times = with_preceding_aggregates(
        batches,
        [],
        ["batch"],
        period_start("batch", 1000 * batch_seconds),
        maxima={"frontier": "newest_ts"},
    )

    lateness_seconds = (
        seconds_between(period_start("event_ts", window_seconds), "frontier")
        - window_seconds
    )
    device_stats = (
        lookup(
            timestamped,
            materialize_unless_small(prior_max_times.select("batch", "frontier")),
            "batch",
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("used"),
            F.array(*(F.count_if(lateness_seconds >= d) for d in delays)).alias("lost"),
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("used")).alias("readings"),
            F.zeroifnull(F.sum(F.col("lost")[index])).alias("lost_readings"),
            F.try_divide(F.sum(F.col("lost")[index]), F.sum("used")).alias(
                "lost_share"
            ),
            F.count(F.when(F.col("lost")[index] > 0, F.col("device_id"))).alias(
                "affected_devices"
            ),
        )
        for index, delay in enumerate(delays)
    ]
    return device_stats.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def sensor_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error queue by gateway and reason, to distinguish sensor faults from transport problems."""
    return count_errors_by_reason(read_landed(spark, data_dir, "sensor_messages"))


def sensor_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's fault rate and longest run of faulty messages, for repair planning."""
    return compute_fault_rates(
        read_landed(spark, data_dir, "sensor_messages"), Register.read(spark, data_dir)
    )


def sensor_unmatched_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices that are excluded from silver because of missing registry entries."""
    return find_unmatched_devices(
        read_landed(spark, data_dir, "sensor_readings"), Register.read(spark, data_dir)
    )


def sensor_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all bus messages by outcome to expose silent data loss in joins and windows."""
    return count_message_outcomes(
        read_landed(spark, data_dir, "sensor_messages"), Register.read(spark, data_dir)
    )


def sensor_lateness_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings the gold layer would drop under each candidate watermark delay."""
    return estimate_late_data_loss(read_landed(spark, data_dir, "sensor_readings"))


def sensor_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices whose clocks need correcting because they run ahead, were reset or produce no timestamp."""
    return detect_clock_errors(read_landed(spark, data_dir, "sensor_readings"))
