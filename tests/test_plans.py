"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from emberlake.operators.joins import lookup, sparse_lookup
from emberlake.plans.queries import discover_queries
from emberlake.session import session_settings
from tests.support import assert_rows, at, get_physical_plan

QUERIES = discover_queries()
REPORTS = (
    "audit_caller_sessions",
    "audit_cross_account_access",
    "audit_daily_activity",
    "audit_denied_bursts",
    "audit_distinct_approx",
    "audit_file_validation",
    "audit_new_source_addresses",
    "audit_resource_last_change",
    "audit_schema_drift",
    "audit_top_callers",
    "sensor_alert_episodes",
    "sensor_drift_trend",
    "sensor_fault_rates",
    "sensor_fleet_rollup",
    "sensor_level_shifts",
    "sensor_location_dashboard",
    "sensor_machine_runs",
    "sensor_minute_series",
    "sensor_minute_summary",
    "sensor_peer_agreement",
    "sensor_peer_correlation",
    "sensor_spikes",
    "sensor_stuck_values",
)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_large_tables_stay_distributed_and_in_the_jvm(
    spark, sample_dir, no_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.findall("SinglePartition|Broadcast|Cartesian|Python|InPandas", plan)


def test_enrichment_with_small_register_avoids_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        QUERIES["sensor_enriched_history"](spark, sample_dir)
    )


def test_enrichment_with_large_register_shuffles_readings_once(
    spark, sample_dir, no_broadcast
):
    plan_lines = get_physical_plan(
        QUERIES["sensor_enriched_history"](spark, sample_dir)
    ).splitlines()
    scan_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "temperature" in line
    )
    assert sum("Exchange" in line for line in plan_lines[:scan_index]) == 1


def test_time_filter_is_pushed_down_through_large_register_join(
    spark, sample_dir, no_broadcast
):
    filtered_df = QUERIES["sensor_enriched_history"](spark, sample_dir).where(
        F.col("event_ts") >= at(0)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_ts",
            get_physical_plan(filtered_df),
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_lookup_prefilters_rows_and_matches_plain_join(spark, no_broadcast, how):
    df = spark.range(5000).withColumn("key", F.nullif(F.col("id") % 1000, F.lit(7)))
    lookup_df = spark.range(0, 1200, 50).select(
        F.col("id").alias("key"), F.lit("found").alias("note")
    )
    actual_df = sparse_lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert "getbit" in get_physical_plan(actual_df)
    assert_rows(actual_df.select(expected_df.columns), expected_df.collect())


def test_minute_summary_uses_partial_aggregation_and_predicate_pushdown(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["sensor_minute_summary"](spark, sample_dir))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "partial_avg" in before_shuffle and "IsNotNull(event_ts)" in before_shuffle
    assert "arrival_ts" not in plan


def test_reports_prune_unused_nested_fields(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES["audit_daily_activity"](spark, sample_dir))
    assert (
        "user_identity:struct<principal_id:string>" in plan
        and "request_parameters" not in plan
    )


def test_top_callers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_physical_plan(QUERIES["audit_top_callers"](spark, sample_dir)),
    )


def test_peer_correlation_pairs_devices_per_day_and_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["sensor_peer_correlation"](spark, sample_dir))
    after_pairing, before_pairing = plan.split("explode(lower")
    _, before_shuffle = after_pairing.split("Exchange")
    assert "partial_covar_pop" in before_shuffle and "explode(upper" in before_shuffle
    assert re.match(
        r" hashpartitioning\(l_id.* day#", before_pairing.split("Exchange")[1]
    )


def test_skew_join_splits_hot_key_when_lookup_table_is_aggregated(spark, no_broadcast):
    skewed_df = spark.range(0, 400_000, 1, 64).withColumn(
        "key", F.when(F.col("id") % 1000 == 0, F.col("id")).otherwise(0)
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_settings):
        totals_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
            F.count("*"), F.sum("id"), F.max("count")
        )
        assert totals_df.collect()[0][0] == 400_000
    assert "skew=true" in get_physical_plan(totals_df)
