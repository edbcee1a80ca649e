"""Tests for the CLI commands, invoked as a scheduler would run them."""

import json

import pytest

from emberlake.cli import main
from emberlake.plans.queries import discover_queries
from tests.support import assert_rows, at, make_envelope, payload


def test_list_queries_prints_every_query_with_description(capsys):
    main(["list-queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_query_writes_result_to_new_directory(spark, awkward_dir, tmp_path):
    main(
        [
            "run-query",
            "audit_table_preview",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run-query", "nothing", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_sensor_job_and_maintenance_commands(database, bus, awkward_dir, capsys):
    lake_args = [
        "--base",
        database.folder.path,
        "--database",
        database.name,
        "--window-seconds",
        "30",
    ]
    run_command = [
        "sensors-run",
        *lake_args,
        "--bus",
        bus.path,
        "--register",
        awkward_dir,
    ]
    bus.deliver(
        make_envelope(1, payload(1, 0, 60)),
        make_envelope(2, payload(1, 1, "80")),
        make_envelope(3, payload(1, 200, 70)),
    )
    for command in (
        run_command,
        ["sensors-replay", *lake_args],
        run_command,
        ["sensors-rebuild", *lake_args, "--since", "2025-03-04"],
    ):
        main(command)
    main(["sensors-recover", *lake_args])
    main(["sensors-compact", *lake_args])
    main(["sensors-retire", *lake_args, "--retention-days", "0"])
    assert_rows(
        database.read("gold").select("window_end", "mean_temp", "event_no"),
        [(at(30), 70.0, 2)],
    )
    assert (
        f"{database.folder.path}/bronze/writer_id=replay/batch_id=0"
        in capsys.readouterr().out.splitlines()
    )


def test_sensors_monitor_populates_monitoring_tables(spark, database, bus, awkward_dir):
    lake_args = ["--base", database.folder.path, "--database", database.name]
    job_args = [*lake_args, "--bus", bus.path, "--register", awkward_dir]
    overheated_messages = [
        make_envelope(index, payload(1, 0, 150)) for index in range(10)
    ]
    bus.deliver(
        *overheated_messages,
        make_envelope(10, payload(1, 1, "ERROR")),
        make_envelope(11, payload(2, 900, 70)),
    )
    main(["sensors-run", *job_args])
    main(["sensors-monitor", *job_args])
    expected_counts = {
        "device_profile": 2,
        "fault_context": 1,
        "distinct_readings": 2,
        "device_states": 2,
        "offline_alerts": 1,
        "location_alarms": 5,
    }
    assert {
        table: database.read(table).count() for table in expected_counts
    } == expected_counts
    assert not spark.streams.active


def test_updating_registry_overwrites_dimension_tables(
    database, awkward_dir, empty_dir
):
    for registry_dir, expected_count in ((empty_dir, 0), (awkward_dir, 4)):
        lake_args = ["--base", database.folder.path, "--database", database.name]
        main(["sensors-update-register", *lake_args, "--register", registry_dir])
        assert database.read("locations").count() == expected_count


def test_audit_job_and_maintenance_commands(database, tmp_path, capsys):
    day_dir = tmp_path / "logs/north/2025/03/04"
    day_dir.mkdir(parents=True)
    # The access key is a dummy value.
    record = {
        "eventID": "a",
        "eventTime": "2025-03-04T00:00:00Z",
        "userIdentity": {"accessKeyId": "key-a"},
    }
    (day_dir / "a.json").write_text(json.dumps({"Records": [record]}))
    lake_args = ["--base", database.folder.path, "--database", database.name]
    main(
        [
            "audit-load",
            *lake_args,
            "--logs",
            str(tmp_path / "logs"),
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ]
    )
    main(["audit-monitor", *lake_args])
    main(["audit-retire", *lake_args, "--retention-days", "0"])
    assert_rows(
        database.read("key_usage").select("access_key_id", "last_ts"),
        [("key-a", at(0))],
    )
    assert_rows(database.read("events").select("event_id"), [("a",)])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_audit_fields_are_added_archived_and_queried_from_another_database(
    database, tmp_path, capsys
):
    day_dir = tmp_path / "logs/north/2025/03/04"
    day_dir.mkdir(parents=True)
    (day_dir / "a.json").write_text(
        json.dumps(
            {"Records": [{"eventTime": "2025-03-04T00:00:00Z", "kind": "unusual"}]}
        )
    )
    lake_args = ["--base", database.folder.path, "--database", database.name]
    log_args = [
        "--logs",
        str(tmp_path / "logs"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(["audit-load", *lake_args, *log_args])
    main(["audit-add-fields", *lake_args, *log_args, "--field", "kind", "kind"])
    main(["audit-archive", *lake_args, "--keep-days", "30"])
    main(
        [
            "sql",
            *lake_args[:3],
            f"{database.name}_attached",
            "SELECT kind FROM archived_events",
        ]
    )
    assert "|unusual|" in capsys.readouterr().out
