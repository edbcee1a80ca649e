"""Tests for monitoring stream state across micro-batches and restarts."""

import logging
import math

import pytest
from pyspark.errors import StreamingQueryException

from emberlake.functions.times import DAY, HOUR
from emberlake.plans.audit.monitors import (
    to_key_usage_rows,
    open_key_usage,
    standard_rules,
    start_error_windows,
    start_findings,
    start_key_usage,
)
from emberlake.plans.sensors import monitors
from emberlake.plans.sensors.profile import (
    PROFILE_TABLE,
    sensor_live_profile,
    start_live_profile,
)
from emberlake.plans.sensors.silver import enrich_readings
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS
from emberlake.storage.batches import BatchId
from emberlake.storage.versions import CatalogRegistration
from emberlake.streaming import summaries
from emberlake.streaming.control import await_termination
from tests.support import (
    START,
    FileStreamFeed,
    assert_rows,
    at,
    crash,
    make_envelope,
    make_dataframe,
    payload,
    make_reading,
    collect_rows,
)


def make_stream_runner(feed, database, table_name, start_query):
    """Return a function that delivers rows, runs the stream from its checkpoint, and reads the output table."""

    def run(*rows):
        feed.deliver(*rows)
        await_termination(start_query(feed.stream))
        return database.read(table_name)

    return run


def make_audit_record(seconds, access_key_id="key-a", service="store", error=None):
    """Build an audit record with a synthetic access key."""
    return {
        "event_time": f"{at(seconds):%Y-%m-%dT%H:%M:%SZ}",
        "event_source": service,
        "error_code": error,
        "user_identity": {"access_key_id": access_key_id},
    }


def test_live_profile_aggregates_all_batches_and_registers_streaming_view(
    spark, database, bus
):
    run = make_stream_runner(
        bus,
        database,
        PROFILE_TABLE,
        lambda stream: start_live_profile(stream, database),
    )
    run(make_envelope(1, payload(1, 0, 60)), make_envelope(2, payload(20, 0, "ERROR")))
    profile_df = run(make_envelope(3, payload(1, 1, 90)), make_envelope(4, None))
    assert_rows(
        profile_df,
        [(None, None, None, None), (1, 60.0, 90.0, 75.0), (20, None, None, None)],
    )
    assert spark.sql(f"SELECT temperature FROM {database.name}_messages").isStreaming


def test_live_profile_is_sorted_by_device_nulls_first(spark, awkward_dir):
    first_id, *other_ids = (
        row[0] for row in collect_rows(sensor_live_profile(spark, awkward_dir))
    )
    assert first_id is None and len(other_ids) > 4 and other_ids == sorted(other_ids)


def test_dedup_drops_duplicates_and_late_rows_across_restarts(database, readings):
    def start_query(stream):
        return monitors.start_dedup(stream, database, lateness_seconds=100)

    run = make_stream_runner(readings, database, "distinct_readings", start_query)
    run(
        make_reading(1, 0, 0.0),
        make_reading(1, 0, 0.0),
        make_reading(1, 1, math.nan),
        make_reading(None, 0, 1),
    )
    run(
        make_reading(1, 0, -0.0, delay=9),
        make_reading(1, 1, math.nan),
        make_reading(1, 0, 5),
        make_reading(1, 200, 5),
    )
    deduplicated_df = run(
        make_reading(1, 0, 0.0), make_reading(1, 99, 5), make_reading(1, 101, 5)
    )
    expected = [
        (at(0), 0.0),
        (at(1), math.nan),
        (at(0), 5.0),
        (at(200), 5.0),
        (at(101), 5.0),
    ]
    assert_rows(deduplicated_df.drop("device_id"), expected)


def test_dedup_keeps_pre_epoch_readings_in_first_batch(database, readings):
    run = make_stream_runner(
        readings,
        database,
        "distinct_readings",
        lambda stream: monitors.start_dedup(stream, database),
    )
    times = [-START.timestamp() - 1, -START.timestamp(), 0]
    deduplicated_df = run(*(make_reading(1, seconds, 70) for seconds in times * 2))
    assert_rows(
        deduplicated_df.select("event_ts"), [(at(seconds),) for seconds in times]
    )


def test_monitors_emit_pre_epoch_alarms_offline_alerts_and_error_windows(
    spark, database, register, readings, tmp_path
):
    pre_epoch = -START.timestamp() - DAY
    audit_feed = FileStreamFeed(
        spark, tmp_path / "records", LANDED_TABLE_SCHEMAS["audit_records"]
    )
    readings.deliver(make_reading(1, pre_epoch, 150), make_reading(2, 0, 70))
    audit_feed.deliver(make_audit_record(pre_epoch), make_audit_record(0))
    silver_df = enrich_readings(readings.stream, register)
    await_termination(
        monitors.start_location_alarms(
            silver_df, database, window_seconds=60, min_readings=1
        )
    )
    await_termination(monitors.start_offline_alerts(readings.stream, database))
    await_termination(start_error_windows(audit_feed.stream, database))
    assert_rows(
        database.read("location_alarms"),
        [(at(pre_epoch), at(pre_epoch + 60), 10, 1, 1, 1.0, 150.0)],
    )
    assert_rows(
        database.read("offline_alerts"), [(1, at(pre_epoch), at(pre_epoch + 600))]
    )
    assert_rows(
        database.read("error_windows"),
        [(at(pre_epoch), at(pre_epoch + HOUR), None, "store", 1, 0, 0.0)],
    )


def test_clock_skew_guard_counts_future_readings_without_advancing_watermark(
    database, readings, caplog
):
    caplog.set_level(logging.INFO, "emberlake")
    valid_rows = [make_reading(1, 0, 70), make_reading(3, 900, 70)]
    for rows in ([make_reading(2, 30 * DAY, 70, delay=-30 * DAY)], valid_rows):
        readings.deliver(*rows)
        for start_query in (monitors.start_dedup, monitors.start_offline_alerts):
            await_termination(
                start_query(readings.stream, database, max_clock_lead_seconds=HOUR)
            )
    assert_rows(database.read("distinct_readings"), [row[:3] for row in valid_rows])
    assert_rows(database.read("offline_alerts"), [(1, at(0), at(600))])
    assert caplog.text.count('"dated_ahead": 1') == 2


def test_out_of_order_reading_does_not_overwrite_device_state(
    database, register, readings
):
    def start_query(stream):
        return monitors.start_device_states(stream, register, database)

    run = make_stream_runner(readings, database, "device_states", start_query)
    run(make_reading(1, 50, 120), make_reading(2, 0, 70), make_reading(404, 0, 70))
    states_df = run(
        make_reading(1, 10, 70, delay=900),
        make_reading(2, 0, 40, delay=1),
        make_reading(2, 99, math.nan),
    )
    assert_rows(
        states_df.select("device_id", "event_ts", "event_no", "status"),
        [(1, at(50), 2, "high"), (2, at(0), 2, "low"), (404, at(0), 1, "unknown")],
    )


def test_batch_replayed_after_upsert_is_not_double_counted(
    database, register, readings, monkeypatch
):
    def start_query(stream):
        return monitors.start_device_states(stream, register, database)

    run = make_stream_runner(readings, database, "device_states", start_query)
    with monkeypatch.context() as patch:
        patch.setattr(
            CatalogRegistration, "add", lambda _catalog, parts: parts and crash()
        )
        with pytest.raises(StreamingQueryException, match="the job died"):
            run(make_reading(1, 0, 70))
    assert_rows(run(make_reading(1, 1, 70)).select("device_id", "event_no"), [(1, 2)])


def test_location_alarm_aggregates_across_batches_and_is_emitted_once(
    database, register, readings
):
    def start_query(stream):
        return monitors.start_location_alarms(
            enrich_readings(stream, register),
            database,
            window_seconds=120,
            min_readings=4,
        )

    run = make_stream_runner(readings, database, "location_alarms", start_query)
    run(make_reading(1, 0, 150), make_reading(1, 1, 70))
    run(make_reading(2, 60, 70), make_reading(2, 61, 70), make_reading(2, 180, 70))
    assert_rows(
        run(make_reading(2, 900, 70)), [(at(0), at(120), 10, 4, 1, 0.25, 150.0)]
    )


def test_offline_alert_is_emitted_when_other_devices_advance_watermark(
    database, readings
):
    run = make_stream_runner(
        readings,
        database,
        "offline_alerts",
        lambda stream: monitors.start_offline_alerts(stream, database),
    )
    assert_rows(run(make_reading(1, 0, 70), make_reading(2, 659, 70)), [])
    assert_rows(run(make_reading(1, 600, 70), make_reading(2, 1259, 70)), [])
    assert_rows(run(make_reading(2, 1261, 70)), [(1, at(600), at(1200))])
    assert_rows(run(make_reading(1, 1300, 70)), [(1, at(600), at(1200))])


def test_fault_context_joins_valid_readings_from_earlier_and_later_batches(
    database, bus
):
    def make_message(sequence_number, device_id, seconds, temperature):
        return make_envelope(sequence_number, payload(device_id, seconds, temperature))

    run = make_stream_runner(
        bus,
        database,
        "fault_context",
        lambda stream: monitors.start_fault_context(stream, database),
    )
    assert run(
        make_message(1, 1, 0, 60),
        make_message(2, 2, 0, 61),
        make_message(3, 3, 290, "ERROR"),
    ).isEmpty()
    run(
        make_message(4, 1, 300, "ERROR"),
        make_message(5, 2, 301, "ERROR"),
        make_message(6, 3, 280, 62),
        make_message(7, 9, 360, 1),
    )
    context_df = run(make_message(8, 9, 900, 1)).select(
        "sequence_number", "good_ts", "good_temp"
    )
    assert_rows(context_df, [(3, at(280), 62.0), (4, at(0), 60.0), (5, None, None)])


def test_hourly_error_window_closes_after_15_minute_watermark_delay(
    spark, database, tmp_path
):
    audit_feed = FileStreamFeed(spark, tmp_path, LANDED_TABLE_SCHEMAS["audit_records"])
    run = make_stream_runner(
        audit_feed,
        database,
        "error_windows",
        lambda stream: start_error_windows(stream, database),
    )
    assert run(make_audit_record(0), make_audit_record(HOUR + 899)).isEmpty()
    closed_windows_df = run(
        make_audit_record(1, error="AccessDenied"), make_audit_record(HOUR + 900)
    )
    assert_rows(closed_windows_df, [(at(0), at(HOUR), None, "store", 2, 1, 0.5)])


def test_key_usage_is_seeded_once_and_updated_incrementally(spark, database, tmp_path):
    audit_feed = FileStreamFeed(spark, tmp_path, LANDED_TABLE_SCHEMAS["audit_records"])
    history_df = make_dataframe(
        spark,
        [make_audit_record(10), make_audit_record(0, "key-b")],
        LANDED_TABLE_SCHEMAS["audit_records"],
    )
    run = make_stream_runner(
        audit_feed,
        database,
        "key_usage",
        lambda stream: start_key_usage(stream, database, history=history_df),
    )
    run(make_audit_record(20, service="compute"), make_audit_record(5, None))
    usage_df = run(make_audit_record(5), make_audit_record(20, service=None))
    assert_rows(
        usage_df,
        [
            ("key-a", at(5), at(20), 4, 3, "compute"),
            ("key-b", at(0), at(0), 1, 0, "store"),
        ],
    )


def test_upsert_writes_only_changed_keys_until_compaction(spark, database):
    usage = open_key_usage(database)

    def make_usage_rows(keys):
        return to_key_usage_rows(
            make_dataframe(
                spark,
                [make_audit_record(0, f"key-{key}") for key in keys],
                LANDED_TABLE_SCHEMAS["audit_records"],
            ),
            True,
        )

    def count_physical_rows():
        return spark.read.parquet(
            *(path for path, _ in collect_rows(usage.table.files()))
        ).count()

    usage.seed(make_usage_rows(range(2000)))
    assert [
        usage.merge(make_usage_rows([*range(40)] * 2), BatchId("stream"))
        for _ in range(2)
    ] == [True, False]
    assert count_physical_rows() == 2040
    usage.merge(
        make_usage_rows([0]), BatchId("stream", summaries.BATCHES_PER_COMPACTION - 1)
    )
    assert count_physical_rows() == 2000
    assert_rows(
        usage.table.read().groupBy("call_count").count(), [(4, 1), (3, 39), (1, 1960)]
    )


def test_findings_are_deduplicated_regardless_of_lateness(spark, database, tmp_path):
    audit_feed = FileStreamFeed(spark, tmp_path, LANDED_TABLE_SCHEMAS["audit_records"])
    run = make_stream_runner(
        audit_feed,
        database,
        "findings",
        lambda stream: start_findings(stream, standard_rules(), database),
    )
    logging_change = {
        "event_id": "a",
        "event_source": "journal.cloud.example",
        "read_only": False,
    }
    root_change = logging_change | {"event_id": None, "user_identity": {"type": "Root"}}
    run(
        logging_change,
        logging_change,
        logging_change | {"event_id": "refused", "error_code": "AccessDenied"},
        make_audit_record(900 * DAY),
    )
    run(root_change, logging_change)
    findings_df = run(root_change).select("rule_name", "event_id")
    assert_rows(
        findings_df,
        [("logging_change", "a"), ("logging_change", None), ("root_use", None)],
    )
