"""Tests for queries with no single correct result, checked against error bounds, holdout accuracy or brute force."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions.network import in_networks
from emberlake.functions.times import DAY, HOUR, utc_date
from emberlake.plans.audit.activity import audit_distinct_approx, service_reach
from emberlake.plans.audit.anomalies import (
    audit_behaviour_outliers,
    rank_behaviour_outliers,
    compute_daily_divergence,
)
from emberlake.plans.audit.records import (
    records_in_files,
    filter_timestamped_records,
    with_caller,
)
from emberlake.plans.audit.tables import audit_table_preview
from emberlake.plans.audit.threats import SUSPECT_NETWORKS
from emberlake.plans.sensors import bands, models
from emberlake.plans.sensors.peers import pair_correlations
from emberlake.plans.sensors.register import Register
from emberlake.plans.specifications import load_sql_specification
from emberlake.sources.landed import read_landed
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS, READING_SCHEMA
from emberlake.storage.scratch import materialize
from tests.brute_force import clip, group_by_key
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_dataframe,
    make_reading,
    collect_rows,
    query_sql_rows,
)


def test_nominal_band_flags_two_percent_of_healthy_and_most_overheated_readings(
    spark, register
):
    healthy_temps = [
        bands.NOMINAL_TEMPERATURE.inv_cdf((step + 0.5) / 1000) for step in range(1000)
    ]
    rows = [make_reading(1, 0, value) for value in healthy_temps] + [
        make_reading(2, 0, value + 60) for value in healthy_temps
    ]
    alert_rates = bands.nominal_band_alerts(
        make_dataframe(spark, rows, READING_SCHEMA), register.sensors
    )
    assert_rows(
        alert_rates.select("device_id", "alert_share"),
        [(1, 0.02), (2, 0.75), (3, None)],
    )


def test_sigma_clipped_bands_match_brute_force(spark, data_dir):
    readings = query_sql_rows(
        "sensors", "FROM {{typed_readings}} SELECT st_id, temperature", data_dir
    )
    expected = []
    for sensor_type, values in group_by_key(
        row for row in readings if math.isfinite(row[1])
    ).items():
        inliers, iterations = clip(values, 3, 15)
        mean = statistics.fmean(inliers)
        half_width = 2.3263478740408408 * statistics.pstdev(inliers)
        expected.append(
            (
                sensor_type,
                len(values),
                len(inliers),
                iterations,
                mean,
                mean - half_width,
                mean + half_width,
            )
        )
    assert_rows(bands.sensor_band_clipped(spark, data_dir), expected)


def test_approximate_bands_are_within_rank_error_bound(spark, data_dir):
    readings = query_sql_rows(
        "sensors",
        "FROM {{typed_readings}} SELECT st_id, event_ts::DATE, temperature",
        data_dir,
    )
    daily_temps = group_by_key(
        (row[:2], row[2]) for row in readings if row[1] and math.isfinite(row[2])
    )
    actual = collect_rows(bands.sensor_band_approx(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in daily_temps.items()
    )
    for sensor_type, day, count, *estimates in actual:
        sorted_temps = sorted(daily_temps[sensor_type, day])
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            lower_index = math.floor((quantile - 0.001) * count) - 1
            upper_index = math.ceil((quantile + 0.001) * count)
            assert (
                sorted_temps[max(lower_index, 0)]
                <= estimate
                <= sorted_temps[min(upper_index, count - 1)]
            )


def test_correlations_are_independent_of_tile_size(spark, awkward_dir):
    tables = (
        read_landed(spark, awkward_dir, name) for name in ("sensor_readings", "sensors")
    )
    correlations = pair_correlations(*tables, tile_devices=2)
    assert_matches_sql(
        correlations,
        load_sql_specification("sensors", "pair_correlations"),
        awkward_dir,
    )


def test_clusters_are_compact_and_assign_devices_to_nearest_centroid(spark, data_dir):
    clusters = models.sensor_behaviour_clusters(spark, data_dir)
    assert_matches_sql(
        clusters.drop("cluster_id"),
        load_sql_specification("sensors", "device_moments"),
        data_dir,
    )
    if devices := collect_rows(clusters.select("mean_temp", "sd_temp", "cluster_id")):
        points, labels = np.array(devices)[:, :2], np.array(devices)[:, 2]
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_sq_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        nearest_sq_dist = np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            axis=0,
        )
        assert set(centroids) <= set(range(5))
        assert (
            np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95
            and assigned_sq_dist.sum() <= (points**2).sum() / 2
        )


def test_identical_devices_share_one_cluster(spark):
    rows = [
        make_reading(device_id, second, 70.1)
        for device_id in range(3)
        for second in range(10)
    ]
    assert (
        models.cluster_devices_by_behaviour(make_dataframe(spark, rows, READING_SCHEMA))
        .select("cluster_id")
        .distinct()
        .count()
        == 1
    )


def test_forecast_beats_both_baselines_on_holdout_period(spark, data_dir):
    examples = query_sql_rows("sensors", "FROM {{alert_examples}}", data_dir)
    forecast = models.sensor_alert_forecast(spark, data_dir)
    assert_rows(
        forecast.drop("probability"),
        [row for row in examples if row[1] >= models.FORECAST_FROM],
    )
    if examples:
        alert_now, alert_next, probability = np.array(
            [row[2:] for row in collect_rows(forecast)], float
        ).T
        base_rate = np.mean(
            [
                row[3]
                for row in examples
                if row[1] < models.FORECAST_FROM - timedelta(minutes=1)
            ]
        )
        assert 0 <= probability.min() and probability.max() <= 1
        for baseline in (alert_now, base_rate):
            assert np.mean((probability - alert_next) ** 2) <= np.mean(
                (baseline - alert_next) ** 2
            )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    readings = read_landed(spark, sample_dir, "sensor_readings")
    registry = Register.read(spark, sample_dir)
    cutoff = models.FORECAST_FROM + timedelta(hours=12)
    altered_temp = F.when(F.col("event_ts") >= cutoff, 500).otherwise(
        F.col("temperature")
    )
    original, altered = (
        models.backtest_alert_forecast(df, registry, models.FORECAST_FROM).filter(
            F.col("window_start") < cutoff
        )
        for df in (readings, readings.withColumn("temperature", altered_temp))
    )
    assert_rows(altered.drop("alert_next"), collect_rows(original.drop("alert_next")))


@pytest.mark.parametrize(
    ("first_forecast", "probability"),
    [(0, 1.0), (300, 0.0)],
    ids=["untrained", "never alerted"],
)
def test_forecast_handles_empty_or_single_class_training_data(
    spark, register, first_forecast, probability
):
    rows = [
        make_reading(1, 60 * minute, 150 if minute == 8 else 70) for minute in range(10)
    ]
    forecast = models.backtest_alert_forecast(
        make_dataframe(spark, rows, READING_SCHEMA), register, at(first_forecast)
    )
    assert_rows(forecast.filter("alert_now").select("probability"), [(probability,)])


def test_daily_and_trailing_week_distinct_estimates_are_within_tolerance(
    spark, data_dir
):
    exact = {
        row[:2]: row[2:]
        for row in query_sql_rows("audit", "FROM {{service_reach}}", data_dir)
    }
    estimated = {
        row[:2]: row[2:] for row in collect_rows(audit_distinct_approx(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (call_count, *distinct_counts) in exact.items():
        assert estimated[key] == (
            call_count,
            *(
                pytest.approx(count, rel=0.05, abs=min(count, 3))
                for count in distinct_counts
            ),
        )


def test_distinct_estimates_are_within_tolerance_when_cardinality_exceeds_sketch_size(
    spark,
):
    records = spark.range(200_000).select(
        F.format_string("2025-02-0%dT00:00:00Z", F.col("id") % 2 + 1).alias(
            "event_time"
        ),
        F.lit("store").alias("event_source"),
        F.struct(F.floor(F.col("id") / 2).cast("string").alias("principal_id")).alias(
            "user_identity"
        ),
        F.col("id").cast("string").alias("source_ip_address"),
    )
    second_day = max(collect_rows(service_reach(records)))
    assert second_day[3:] == pytest.approx(
        (100_000, 100_000, 100_000, 200_000), rel=0.05
    )


def test_each_caller_day_has_unique_outlier_rank(spark, data_dir):
    calls = query_sql_rows(
        "audit", "FROM {{records}} SELECT principal_id, event_ts::DATE", data_dir
    )
    daily_counts = Counter(call for call in calls if None not in call)
    columns = "outlier_rank", "score", "principal_id", "event_date", "call_count"
    ranked = sorted(
        collect_rows(audit_behaviour_outliers(spark, data_dir).select(*columns))
    )
    assert {row[2:4]: row[4] for row in ranked} == daily_counts
    assert [row[0] for row in ranked] == list(range(1, len(daily_counts) + 1))
    assert all(previous[1] >= current[1] >= 0 for previous, current in pairwise(ranked))


def test_daily_address_divergence_matches_brute_force(spark, awkward_dir):
    statement = "FROM {{records}} SELECT principal_id, event_ts::DATE, coalesce(source_ip_address, '')"
    daily_addresses = group_by_key(
        (call[:2], call[2])
        for call in query_sql_rows("audit", statement, awkward_dir)
        if None not in call
    )

    def get_frequency(address, caller_day):
        return daily_addresses[caller_day].count(address) / len(
            daily_addresses[caller_day]
        )

    expected = []
    for caller_day, addresses in daily_addresses.items():
        other_keys = [key for key in daily_addresses if key != caller_day]
        same_caller_keys = [key for key in other_keys if key[0] == caller_day[0]]
        divergence = 0.0
        for address in set(addresses):
            global_baseline = (
                sum(get_frequency(address, key) for key in other_keys) + 1
            ) / (len(daily_addresses) + 1)
            caller_baseline = (
                sum(get_frequency(address, key) for key in same_caller_keys)
                + global_baseline
            ) / (len(same_caller_keys) + 1)
            divergence += get_frequency(address, caller_day) * math.log(
                get_frequency(address, caller_day) / caller_baseline
            )
        expected.append(
            (*caller_day, divergence * len(addresses) / (len(addresses) + 5))
        )
    actual = compute_daily_divergence(read_landed(spark, awkward_dir, "audit_records"))
    assert_rows(
        actual.select("principal_id", "event_date", "address_surprise"), expected
    )


def test_compromised_account_ranks_first_despite_noisy_account(spark):
    def make_call(caller, day, hour, origin):
        return {
            "event_time": f"{at(day * DAY + hour * HOUR):%Y-%m-%dT%H:%M:%SZ}",
            "user_identity": {"principal_id": caller},
            **dict.fromkeys(("aws_region", "source_ip_address", "user_agent"), origin),
        }

    rng = Random(6)
    normal_calls = [
        make_call(caller, day, rng.randint(9, 11), f"desk of {caller}")
        for caller in "abc"
        for day in [*range(9)] * 6
    ]
    scanner_calls = [
        make_call("scanner", day, hour, "fleet")
        for day in range(9)
        for hour in [*range(24)] * 3
    ]
    attacker_calls = [make_call("b", 9, 3, "elsewhere")] * 6
    ranked = rank_behaviour_outliers(
        make_dataframe(
            spark,
            normal_calls + scanner_calls + attacker_calls,
            LANDED_TABLE_SCHEMAS["audit_records"],
        )
    )
    assert_rows(
        ranked.filter("outlier_rank = 1").select("principal_id", "event_date"),
        [("b", at(9 * DAY).date())],
    )


def test_most_top_outliers_have_calls_from_suspect_networks(spark, larger_sample_dir):
    statement = "FROM {{incident_timeline}} SELECT principal_id, event_ts::DATE WHERE from_suspect"
    incidents = set(query_sql_rows("audit", statement, larger_sample_dir))
    top_outliers = audit_behaviour_outliers(spark, larger_sample_dir).filter(
        F.col("outlier_rank") <= len(incidents)
    )
    assert (
        len(
            incidents.intersection(
                collect_rows(top_outliers.select("principal_id", "event_date"))
            )
        )
        > len(incidents) / 2
    )


def test_suspect_days_rank_high_in_holdout_month(spark, larger_sample_dir):
    records = materialize(
        records_in_files(read_landed(spark, larger_sample_dir, "audit_files"))
    )
    suspect_calls = filter_timestamped_records(with_caller(records)).filter(
        in_networks(F.col("source_ip_address"), SUSPECT_NETWORKS)
    )
    incidents = set(
        collect_rows(suspect_calls.select("principal_id", utc_date("event_ts")))
    )
    ranked = collect_rows(
        rank_behaviour_outliers(records).select(
            "outlier_rank", "principal_id", "event_date"
        )
    )
    assert statistics.median(
        rank for rank, *caller_day in ranked if tuple(caller_day) in incidents
    ) < 0.1 * len(ranked)


def test_preview_returns_up_to_twenty_stored_rows(spark, data_dir):
    preview = audit_table_preview(spark, data_dir)
    stored_rows = Counter(
        query_sql_rows(
            "audit", "FROM {{records}} SELECT " + ", ".join(preview.columns), data_dir
        )
    )
    preview_rows = Counter(collect_rows(preview))
    assert preview_rows <= stored_rows and preview_rows.total() == min(
        20, stored_rows.total()
    )
