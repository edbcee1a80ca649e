"""API usage reports by caller, account, service and source address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.times import utc_date
from emberlake.operators.sessions import aggregate_partial_sessions
from emberlake.plans.audit.records import (
    call_counts,
    error_share,
    summed_call_counts,
    filter_timestamped_records,
    with_caller,
    with_event_ts,
)
from emberlake.sources.landed import read_landed

# 2 ** 14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def daily_activity(records: DataFrame) -> DataFrame:
    """Aggregate calls by UTC day, account, region and service. Nulls form their own groups."""
    event_date = utc_date("event_ts").alias("event_date")
    grouped = with_event_ts(records).groupBy(
        event_date, "recipient_account_id", "aws_region", "event_source"
    )
    caller_count = F.count_distinct("user_identity.principal_id").alias("caller_count")
    return grouped.agg(*call_counts(), error_share(), caller_count)


def top_callers(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's top callers, with their share of its calls and their most frequent action.

    The rank filter directly follows the ranking so that each task keeps only its local top N before
    the shuffle. Account totals are then joined to the reduced result.
    """
    calls = with_caller(records).filter(F.col("recipient_account_id").isNotNull())
    frequency_order = F.when(
        F.col("event_name").isNotNull(), F.struct(-F.col("calls"), "event_name")
    )
    callers = (
        calls.groupBy("recipient_account_id", "principal_id", "event_name")
        .agg(F.count("*").alias("calls"))
        .groupBy("recipient_account_id", "principal_id")
        .agg(
            F.sum("calls").alias("call_count"),
            F.min_by("event_name", frequency_order).alias("top_event_name"),
        )
    )
    rank_window = Window.partitionBy("recipient_account_id").orderBy(
        F.desc("call_count"), "principal_id"
    )
    ranked = callers.withColumn("caller_rank", F.row_number().over(rank_window))
    ranked = ranked.filter(F.col("caller_rank") <= top_n)
    account_totals = callers.groupBy("recipient_account_id").agg(
        F.sum("call_count").alias("account_calls")
    )
    return ranked.join(account_totals, "recipient_account_id").select(
        "recipient_account_id",
        "caller_rank",
        "principal_id",
        "call_count",
        (F.col("call_count") / F.col("account_calls")).alias("account_share"),
        "top_event_name",
    )


def caller_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each caller's activity. A gap of ``gap_seconds`` or more starts a new session."""
    calls = filter_timestamped_records(with_caller(records))
    dims = ["event_source", "source_ip_address"]
    partials = aggregate_partial_sessions(
        calls, "principal_id", "event_ts", gap_seconds, by=dims, measures=call_counts()
    )
    return partials.groupBy("principal_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"),
        *summed_call_counts(),
        F.count_distinct("event_source").alias("service_count"),
        F.count_distinct("source_ip_address").alias("address_count"),
    )


def service_reach(records: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct callers and addresses per service for each day and its trailing week.

    HyperLogLog sketches are built once per day, then unioned to produce the weekly estimates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, SKETCH_PRECISION)

    daily_sketches = (
        filter_timestamped_records(records)
        .filter(F.col("event_source").isNotNull())
        .groupBy("event_source", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("call_count"),
            build_sketch("user_identity.principal_id").alias("callers"),
            build_sketch("source_ip_address").alias("addresses"),
        )
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    sketch_cols = ("callers", "addresses")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy("event_source", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            get_current_day_value(F.col("call_count")).alias("call_count"),
            *(
                get_current_day_value(F.hll_sketch_estimate(name)).alias(f"day_{name}")
                for name in sketch_cols
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
                for name in sketch_cols
            ),
        )
        .filter(F.col("call_count").isNotNull())
    )


def frequent_addresses(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return source addresses that account for at least ``min_share`` of calls with a non-null address.

    A frequency sketch would have to be merged in one task. Aggregating map-side and shuffling only
    the counts also takes a single pass, stays parallel and gives exact results.
    """
    calls_with_address = records.filter(F.col("source_ip_address").isNotNull())
    counts = calls_with_address.groupBy("source_ip_address").agg(
        F.count("*").alias("estimated_calls")
    )
    counts = counts.withColumn(
        "total_calls", counts.agg(F.sum("estimated_calls")).scalar()
    )
    return counts.filter(F.col("estimated_calls") / F.col("total_calls") >= min_share)


def audit_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures, writes and callers per day, account, region and service."""
    return daily_activity(read_landed(spark, data_dir, "audit_records"))


def audit_top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five callers per account and each caller's most frequent action."""
    return top_callers(read_landed(spark, data_dir, "audit_records"))


def audit_caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each caller's activity using a 30-minute inactivity gap."""
    return caller_sessions(read_landed(spark, data_dir, "audit_records"))


def audit_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers and addresses per service, by day and by trailing week."""
    return service_reach(read_landed(spark, data_dir, "audit_records"))


def audit_frequent_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source addresses that account for at least 0.2 percent of calls."""
    return frequent_addresses(read_landed(spark, data_dir, "audit_records"))
