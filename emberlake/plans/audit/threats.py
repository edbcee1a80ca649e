"""Detection rules for suspected attacks and insecure logins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.documents import get_string_field
from emberlake.functions.network import in_networks
from emberlake.functions.times import DAY, HOUR, period_start, seconds_between
from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.operators.rolling import with_latest_state, with_preceding_aggregates
from emberlake.operators.sessions import aggregate_partial_sessions
from emberlake.plans.audit.records import (
    filter_direct_calls,
    filter_timestamped_records,
    with_caller,
    with_event_ts,
)
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize

REFUSAL_CODES = ("AccessDenied", "LoginFailed")
SUSPECT_NETWORKS = ("203.0.113.0/24", "198.51.100.0/24")


def denied_bursts(
    records: DataFrame, max_gap_seconds: int = 60, min_calls: int = 5
) -> DataFrame:
    """Sessionize denied calls by source IP to detect bursts. Duplicate deliveries of a call count once."""
    denied_calls = filter_timestamped_records(
        records.filter(F.col("error_code").isin(*REFUSAL_CODES))
    )
    partial_sessions = aggregate_partial_sessions(
        denied_calls.filter(F.col("source_ip_address").isNotNull()),
        "source_ip_address",
        "event_ts",
        max_gap_seconds,
        by=["event_ts", "event_id", "event_name", "user_identity.principal_id"],
        measures=[F.count_if(F.col("event_id").isNull()).alias("without_id")],
        split_at_gap=False,
    )
    return (
        partial_sessions.groupBy("source_ip_address", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            (F.count_distinct("event_ts", "event_id") + F.sum("without_id")).alias(
                "call_count"
            ),
            F.count_distinct("event_name").alias("action_count"),
            F.count_distinct("principal_id").alias("caller_count"),
        )
        .filter(F.col("call_count") >= min_calls)
    )


def refused_then_allowed(records: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find successful calls where the same caller was recently denied the same action.

    This suggests that permissions were changed in between, possibly by the caller. Caller/action pairs
    with no denials are filtered out first, so most records skip the time-based shuffle.
    """
    keys = ["principal_id", "event_source", "event_name"]
    is_denied = F.col("error_code").eqNullSafe("AccessDenied")
    calls = filter_timestamped_records(with_caller(records)).filter(
        is_denied | F.col("error_code").isNull()
    )
    calls = calls.select(
        *keys, "event_id", "event_ts", F.when(is_denied, True).alias("was_denied")
    )
    denied_keys = materialize_unless_small(
        calls.filter("was_denied").select(keys).distinct()
    )
    candidates = materialize(lookup(calls, denied_keys, keys, "semi"))
    allowed_calls = with_latest_state(
        candidates, keys, "event_ts", "was_denied", within_seconds
    ).filter("was_denied")
    return allowed_calls.select(
        *keys, "event_id", "event_ts", F.col("state_ts").alias("denied_ts")
    )


def logins_without_mfa(records: DataFrame) -> DataFrame:
    """Find identities with at least one successful console login that has no recorded MFA."""
    logins = with_event_ts(
        records.filter(F.col("event_name") == "ConsoleLogin")
    ).select(
        "user_identity.arn",
        "event_ts",
        F.col("user_identity.type").eqNullSafe("Root").alias("is_root"),
        F.col("response_elements")["ConsoleLogin"]
        .eqNullSafe("Success")
        .alias("succeeded"),
        get_string_field(F.col("additional_event_data"), "MFAUsed")
        .eqNullSafe("Yes")
        .alias("used_mfa"),
    )
    succeeded_without_mfa = F.col("succeeded") & ~F.col("used_mfa")
    return (
        logins.filter(F.col("arn").isNotNull())
        .groupBy("arn")
        .agg(
            F.count("*").alias("login_count"),
            F.count_if(~F.col("succeeded")).alias("failed_count"),
            F.count_if(succeeded_without_mfa).alias("no_mfa_count"),
            F.bool_or("is_root").alias("is_root"),
            F.max(F.when(succeeded_without_mfa, F.col("event_ts"))).alias(
                "last_no_mfa_ts"
            ),
        )
        .filter("no_mfa_count > 0")
    )


def new_source_addresses(
    records: DataFrame, baseline_seconds: int = 7 * DAY
) -> DataFrame:
    """Find source IPs that a caller first used at least ``baseline_seconds`` after its first call."""
    caller_ips = materialize_unless_small(
        filter_timestamped_records(filter_direct_calls(records))
        .groupBy("principal_id", "source_ip_address")
        .agg(F.min("event_ts").alias("first_ts"), F.count("*").alias("call_count"))
    )
    callers = caller_ips.groupBy("principal_id").agg(
        F.min("first_ts").alias("caller_since")
    )
    addresses = caller_ips.groupBy("source_ip_address").agg(
        F.min("first_ts").alias("address_since")
    )
    ip_counts = caller_ips.groupBy("principal_id", "first_ts").agg(
        F.count("*").alias("added")
    )
    prior_counts = with_preceding_aggregates(
        ip_counts,
        ["principal_id"],
        ["first_ts"],
        period_start("first_ts", DAY),
        sums={"known_addresses": "added"},
    )

    new_ips = lookup(caller_ips, callers, "principal_id")
    new_ips = new_ips.filter(
        seconds_between("caller_since", "first_ts") >= baseline_seconds
    )
    return lookup(
        lookup(new_ips, prior_counts, ["principal_id", "first_ts"]),
        addresses,
        "source_ip_address",
    ).select(
        *caller_ips.columns,
        "known_addresses",
        (F.col("address_since") == F.col("first_ts")).alias("new_to_all"),
    )


def incident_timeline(
    records: DataFrame, networks: Sequence[str], window_seconds: int = DAY
) -> DataFrame:
    """Return each caller's calls from any IP in the ``window_seconds`` after its first call from ``networks``."""
    calls = filter_timestamped_records(with_caller(records))
    calls = calls.withColumn(
        "from_suspect", in_networks(F.col("source_ip_address"), networks)
    )
    first_seen = (
        calls.filter("from_suspect")
        .groupBy("principal_id")
        .agg(F.min("event_ts").alias("contact_ts"))
    )
    elapsed = seconds_between("contact_ts", "event_ts").cast("long")
    return (
        lookup(calls, materialize_unless_small(first_seen), "principal_id")
        .filter((elapsed >= 0) & (elapsed < window_seconds))
        .select(
            "principal_id",
            "event_ts",
            elapsed.alias("seconds_after"),
            "from_suspect",
            "event_id",
            "event_name",
            "source_ip_address",
            "error_code",
        )
    )


def audit_denied_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of denied calls from one IP, a sign of probing or brute-force attempts."""
    return denied_bursts(read_landed(spark, data_dir, "audit_records"))


def audit_refused_then_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calls that succeeded within an hour of being denied, a sign of privilege escalation."""
    return refused_then_allowed(read_landed(spark, data_dir, "audit_records"))


def audit_logins_without_mfa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identities, including root, that logged in to the console without MFA."""
    return logins_without_mfa(read_landed(spark, data_dir, "audit_records"))


def audit_new_source_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new source IPs for callers first seen at least a week earlier."""
    return new_source_addresses(read_landed(spark, data_dir, "audit_records"))


def audit_incident_timeline(
    spark: SparkSession, data_dir: str, networks: Sequence[str] = SUSPECT_NETWORKS
) -> DataFrame:
    """Report each caller's activity in the 24 hours after its first call from a suspect network."""
    return incident_timeline(read_landed(spark, data_dir, "audit_records"), networks)
