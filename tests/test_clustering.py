"""Tests that table clustering preserves rows and enables file skipping."""

from itertools import pairwise

from emberlake.functions.times import DAY
from emberlake.plans.audit.tables import audit_cluster_by_time
from emberlake.plans.sensors.gold import sensor_gold_cluster_time_device
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS
from tests.support import (
    assert_rows,
    get_file_ranges,
    make_reading,
    collect_rows,
    mean_file_scan_fraction,
    query_sql_rows,
    write_rows,
)


def test_clustering_by_time_preserves_rows_in_non_overlapping_files(spark, data_dir):
    clustered = audit_cluster_by_time(spark, data_dir)
    expected = query_sql_rows(
        "audit", "FROM {{records}} SELECT event_id, event_ts, event_name", data_dir
    )
    assert_rows(clustered.drop("file_id"), expected)
    ranges = get_file_ranges(collect_rows(clustered.select("event_ts", "file_id")))
    assert len(ranges) >= 8 or not expected
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_device_lookups_skip_files_when_gold_spans_many_days(spark, tmp_path):
    tables = {
        "sensors": [(device_id, 1, 1) for device_id in range(16)],
        "sensor_types": [(1, "probe", "Acme", 50.0, 100.0)],
        "locations": [(1, "Hall", "Oslo", 60.0, 10.75)],
        "sensor_readings": [
            make_reading(device_id, day * DAY, 70)
            for device_id in range(16)
            for day in range(32)
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", rows, LANDED_TABLE_SCHEMAS[name])
    clustered = sensor_gold_cluster_time_device(spark, str(tmp_path))
    assert (
        mean_file_scan_fraction(collect_rows(clustered.select("device_id", "file_id")))
        <= 0.65
    )
