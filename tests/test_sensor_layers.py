"""Test the bronze, silver and gold layers across batches, restarts and failures. Malformed payloads are synthetic."""

import json
import logging
import math
import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberlake.functions.times import DAY
from emberlake.plans.sensors.gold import GoldTable, Windowing, aggregate_device_windows
from emberlake.plans.sensors.lakehouse import SensorLakehouse, run_sensor_job
from emberlake.plans.sensors.quality import hourly_row_counts
from emberlake.plans.sensors.register import (
    SENSORS_TABLE,
    create_dimensions,
    replace_dimension,
)
from emberlake.plans.sensors.silver import (
    SilverTable,
    count_alerts_per_device,
    enrich_readings,
)
from emberlake.sources.bus import stream_new_messages
from emberlake.sources.schemas import READING_SCHEMA
from emberlake.storage.table import Table
from emberlake.streaming.control import await_termination
from tests.support import (
    START,
    assert_rows,
    at,
    crash,
    make_envelope,
    make_dataframe,
    payload,
    make_reading,
    collect_rows,
)


def make_message(sequence_number, seconds, temperature, device=1):
    return make_envelope(
        sequence_number, payload(device, seconds, temperature), seconds
    )


def windows(gold):
    return gold.dashboard().select("window_start", "mean_temp", "event_no")


def test_create_dimensions_skips_existing_table_case_insensitively(
    spark, database, register
):
    spark.range(1).write.saveAsTable(database.qualified("Locations"))
    create_dimensions(database, register)
    assert_rows(database.read("locations"), [(0,)])
    assert_rows(
        database.read("sensors").select("device_id", "max_accept_temp"),
        [(1, 100.0), (2, 100.0), (3, None)],
    )


def test_alerts_use_strict_comparison_and_are_null_without_threshold(spark, register):
    cases = [
        (1, 100.0),
        (1, 100.1),
        (1, 50.0),
        (1, 49.9),
        (1, math.nan),
        (3, 999.0),
        (404, 70.0),
        (None, 70.0),
    ]
    silver_df = enrich_readings(
        make_dataframe(
            spark,
            [make_reading(device, 0, value) for device, value in cases],
            READING_SCHEMA,
        ),
        register,
    )
    assert_rows(
        silver_df.select("temperature", "temp_high_alert", "temp_low_alert"),
        [
            (100.0, False, False),
            (100.1, True, False),
            (50.0, False, False),
            (49.9, False, True),
            (math.nan, True, False),
            (999.0, None, None),
        ],
    )


def test_running_silver_stream_applies_updated_thresholds_to_new_rows_only(
    spark, database, register, readings
):
    create_dimensions(database, register)
    silver = SilverTable.open(database)
    readings.deliver(make_reading(1, 0, 90))
    query = silver.start(readings.stream, "50 milliseconds")
    try:
        query.processAllAvailable()
        updated_sensors_df = register.sensor_dimension().withColumn(
            "max_accept_temp", F.lit(80.0)
        )
        replace_dimension(database, SENSORS_TABLE, updated_sensors_df)
        readings.deliver(make_reading(1, 1, 90))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        count_alerts_per_device(silver.table.read(), "max_accept_temp"),
        [(1, 100.0, 1, 0, 0), (1, 80.0, 1, 1, 0)],
    )
    counts_df = hourly_row_counts(
        landed=spark.read.parquet(readings.path), silver=silver.table.read()
    )
    assert_rows(counts_df, [(at(0), 2, 2)])


def test_closed_windows_are_emitted_once_and_open_windows_survive_restart(
    database, register, readings
):
    gold = GoldTable.open(database)

    def run(*rows):
        readings.deliver(*rows)
        await_termination(gold.start(enrich_readings(readings.stream, register)))
        return windows(gold)

    assert_rows(run(make_reading(1, 10, 60), make_reading(1, 119.999, 70)), [])
    assert_rows(
        run(make_reading(1, 59, 80), make_reading(1, 120, 70)), [(at(0), 70.0, 2)]
    )
    late_reading = make_reading(1, 30, 99)
    open_window_reading = make_reading(1, 60, 90)
    assert_rows(
        run(late_reading, open_window_reading, make_reading(1, 180, 70)),
        [(at(0), 70.0, 2), (at(60), 80.0, 2)],
    )


def test_gold_preserves_state_when_written_batch_is_replayed(
    database, register, readings, monkeypatch
):
    gold = GoldTable.open(database)
    original_append = Table.append
    readings.deliver(make_reading(1, 10, 60))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", lambda *args: original_append(*args) and crash())
        with pytest.raises(StreamingQueryException, match="the job died"):
            await_termination(gold.start(enrich_readings(readings.stream, register)))
    readings.deliver(make_reading(1, 20, 80), make_reading(1, 500, 70))
    await_termination(gold.start(enrich_readings(readings.stream, register)))
    assert_rows(windows(gold), [(at(0), 70.0, 2)])


def test_clock_skew_guard_prevents_future_reading_from_closing_windows(
    database, register, readings
):
    gold = GoldTable.open(database, Windowing(max_clock_lead_seconds=60))
    for rows in (
        [make_reading(1, 10, 60), make_reading(2, DAY, 70, delay=-DAY)],
        [make_reading(1, 20, 80), make_reading(1, 120, 70)],
    ):
        readings.deliver(*rows)
        await_termination(gold.start(enrich_readings(readings.stream, register)))
    assert_rows(windows(gold), [(at(0), 70.0, 2)])


def test_backfill_and_merge_late_are_idempotent(spark, database, register):
    gold = GoldTable.open(database)
    on_time_df = enrich_readings(
        make_dataframe(
            spark,
            [make_reading(1, 0, 60), make_reading(1, 1, 70), make_reading(3, 0, 1)],
            READING_SCHEMA,
        ),
        register,
    )
    late_df = enrich_readings(
        make_dataframe(
            spark,
            [make_reading(1, 2, 110), make_reading(1, DAY, 70), make_reading(3, 1, 3)],
            READING_SCHEMA,
        ),
        register,
    )
    for _ in range(2):
        gold.backfill(on_time_df)
    for _ in range(2):
        gold.merge_late(late_df, "monday")
    assert_rows(
        gold.table.read().select(
            "window_start",
            "device_id",
            "mean_temp",
            "event_no",
            "alert_share",
            "late_no",
        ),
        [
            (at(0), 1, 80.0, 3, 1 / 3, 1),
            (at(DAY), 1, 70.0, 1, 0.0, 1),
            (at(0), 3, 2.0, 2, None, 1),
        ],
    )


@pytest.mark.parametrize("stream_first", [True, False])
def test_backfill_overlapping_stream_does_not_duplicate_windows(
    spark, database, register, readings, stream_first
):
    gold = GoldTable.open(database)
    readings.deliver(make_reading(1, 0, 60), make_reading(1, 600, 60))
    silver_df = enrich_readings(spark.read.parquet(readings.path), register)
    if stream_first:
        await_termination(gold.start(enrich_readings(readings.stream, register)))
        with pytest.raises(ValueError, match="has not closed"):
            gold.merge_late(silver_df, "too early")
    gold.backfill(silver_df)
    readings.deliver(make_reading(1, 601, 80), make_reading(1, 900, 70))
    await_termination(gold.start(enrich_readings(readings.stream, register)))
    assert_rows(windows(gold), [(at(0), 60.0, 1), (at(600), 70.0, 2)])


def test_rebuild_adds_previously_empty_closed_windows(database, register, bus):
    lakehouse = SensorLakehouse(database)
    for messages in (
        [make_message(1, 0, 60), make_message(2, 600, 70)],
        [make_message(3, 539, 80), make_message(4, 540, 90)],
    ):
        bus.deliver(*messages)
        lakehouse.run_once(bus.stream, register)
    lakehouse.rebuild_gold()
    assert_rows(windows(lakehouse.gold), [(at(0), 60.0, 1), (at(480), 80.0, 1)])


def test_unmatched_readings_are_recovered_once_after_sensor_is_registered(
    database, register, bus
):
    lakehouse = SensorLakehouse(database)
    bus.deliver(
        make_message(1, 0, 60),
        *[make_message(2, 0, "NaN", device=2)] * 2,
        make_message(3, 0, 70, device=404),
    )
    lakehouse.run_once(
        bus.stream, replace(register, sensors=register.sensors.filter("device_id = 1"))
    )
    replace_dimension(database, SENSORS_TABLE, register.sensor_dimension())
    bus.deliver(make_message(2, 0, "NaN", device=2))
    await_termination(lakehouse.bronze.start(bus.stream))
    for _ in range(2):
        lakehouse.recover_unmatched()
    silver_df = lakehouse.silver.table.read().select("device_id", "recovered")
    assert_rows(silver_df, [(1, False), (2, False), (2, True), (2, True)])


def test_scheduled_runs_stay_consistent_across_error_replay_and_compaction(
    spark, database, register, bus
):
    def run():
        return run_sensor_job(bus.stream, register, database.folder.path, database.name)

    bus.deliver(
        make_message(1, 0, 60),
        make_message(2, 1, "80"),
        make_message(2, 1, "80"),
        make_message(3, 2, "80 C"),
    )
    run().bronze.replay_errors()
    run().compact()
    bus.deliver(make_message(4, 130, 70))
    lakehouse = run()
    lakehouse.bronze.replay_errors()
    lakehouse.compact()
    assert_rows(windows(run().gold), [(at(0), 70.0, 2)])
    assert [database.read(layer).count() for layer in ("bronze", "silver", "gold")] == [
        3,
        3,
        1,
    ]
    assert lakehouse.bronze.errors.read().count() == 3
    assert not spark.streams.active


def test_rebuild_restores_dropped_late_readings_since_given_date(
    database, register, bus
):
    lakehouse = SensorLakehouse(database)
    bus.deliver(
        make_message(1, -DAY, 60), make_message(2, 0, 60), make_message(3, 600, 70)
    )
    lakehouse.run_once(bus.stream, register)
    bus.deliver(make_message(4, -DAY, 80), make_message(5, 0, 80))
    lakehouse.run_once(bus.stream, register)

    lakehouse.rebuild_gold(since=date(2025, 3, 4))
    assert_rows(windows(lakehouse.gold), [(at(-DAY), 60.0, 1), (at(0), 70.0, 2)])
    lakehouse.rebuild_gold()
    bus.deliver(make_message(6, 900, 70))
    lakehouse.run_once(bus.stream, register)
    assert_rows(
        windows(lakehouse.gold),
        [(at(-DAY), 70.0, 2), (at(0), 70.0, 2), (at(600), 70.0, 1)],
    )


def test_rebuild_preserves_previous_day_when_window_spans_midnight(
    spark, database, register
):
    gold = GoldTable.open(database, Windowing(seconds=7 * 60))
    rows = [make_reading(1, seconds, 60) for seconds in (-DAY / 2, -1, 1, DAY / 2)]
    silver_df = enrich_readings(make_dataframe(spark, rows, READING_SCHEMA), register)
    gold.backfill(silver_df)
    original_windows = collect_rows(windows(gold))
    gold.rebuild(silver_df, since=date(2025, 3, 4))
    assert len(original_windows) == 3
    assert_rows(windows(gold), original_windows)


def test_rebuild_rejects_mismatched_window_duration(spark, database, register):
    silver_df = enrich_readings(
        make_dataframe(spark, [make_reading(1, 0, 60)], READING_SCHEMA), register
    )
    GoldTable.open(database, Windowing(seconds=30)).backfill(silver_df)
    with pytest.raises(ValueError, match="last 30 seconds"):
        GoldTable.open(database).rebuild(silver_df)


def test_rebuild_preserves_windows_written_concurrently_by_stream(
    database, register, bus, monkeypatch
):
    lakehouse = SensorLakehouse(database)
    original_upsert = Table.upsert
    bus.deliver(make_message(1, 0, 60), make_message(2, 600, 70))
    lakehouse.run_once(bus.stream, register)

    def upsert_after_concurrent_batch(*args):
        bus.deliver(make_message(3, 900, 80))
        lakehouse.run_once(bus.stream, register)
        return original_upsert(*args)

    monkeypatch.setattr(Table, "upsert", upsert_after_concurrent_batch)
    lakehouse.rebuild_gold()
    assert_rows(windows(lakehouse.gold), [(at(0), 60.0, 1), (at(600), 70.0, 1)])


def test_service_skips_initial_backlog_but_catches_up_after_downtime(
    spark, database, register, bus
):
    lakehouse = SensorLakehouse(database)

    def run_service(*messages):
        stream = stream_new_messages(spark, bus.path, database.checkpoints)
        with lakehouse.serve(stream, register, "50 milliseconds") as service:
            assert len(spark.streams.active) == 3
            bus.deliver(*messages)
            service.catch_up()
        assert not spark.streams.active

    bus.deliver(make_message(1, 0, 10))
    run_service(make_message(2, 1, 60))
    bus.deliver(make_message(3, 2, 80))
    run_service(make_message(4, 120, 70))
    assert collect_rows(windows(lakehouse.gold)) == [(at(0), 70.0, 2)]


def test_service_stops_all_streams_when_one_fails(
    spark, database, register, bus, monkeypatch
):
    monkeypatch.setattr(SilverTable, "_store", crash)
    bus.deliver(make_message(1, 0, 70))
    with (
        pytest.raises(StreamingQueryException, match="the job died"),
        SensorLakehouse(database).serve(
            bus.stream, register, "50 milliseconds"
        ) as service,
    ):
        service.wait(poll_seconds=0.1)
    assert not spark.streams.active


@pytest.mark.parametrize("seconds", [60, 11 * 60])
def test_streaming_matches_batch_for_pre_epoch_windows(
    database, register, bus, seconds
):
    lakehouse = SensorLakehouse(database, Windowing(seconds))
    times = (-300_000 * DAY, -START.timestamp() - 3595, -START.timestamp(), 0, DAY)
    bus.deliver(*(make_envelope(1, payload(1, time, 60)) for time in times))
    lakehouse.run_once(bus.stream, register)
    closed_windows_df = aggregate_device_windows(
        lakehouse.silver.table.read(), seconds
    ).filter(F.col("window_end") < at(DAY))
    assert closed_windows_df.count() == 4
    assert_rows(lakehouse.gold.dashboard(), collect_rows(closed_windows_df))
