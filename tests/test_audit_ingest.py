"""Tests for ingesting audit log files from disk. All records and malformed lines are synthetic."""

import gzip
import json
import os

import pytest

from emberlake.plans.audit.flatten import map_entries
from emberlake.plans.audit.ingest import load_status, open_events, run_audit_job
from emberlake.plans.audit.upkeep import add_fields, archive_expired
from emberlake.session import session_settings
from emberlake.storage.table import Table
from emberlake.storage.versions import CatalogRegistration
from tests.awkward import EDGE_CASE_LINES
from tests.support import assert_rows, at, crash, collect_rows


@pytest.fixture
def deliver(tmp_path):
    def write_log_file(name, *lines):
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "\n".join(lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        return path

    return write_log_file


@pytest.fixture
def load(spark, database, tmp_path):
    def run_job(**options):
        paths = (
            str(tmp_path / "logs"),
            database.folder.path,
            str(tmp_path / "checkpoint"),
        )
        return run_audit_job(spark, *paths, database.name, **options).read()

    return run_job


@pytest.fixture
def backlog(deliver):
    """Write three log files to each of 40 directories and return their event IDs. All events are dated 3 March."""
    event_ids = [str(index) for index in range(120)]
    for event_id in event_ids:
        deliver(
            f"region-{int(event_id) % 40}/2025/03/03/{event_id}.json",
            document(event_id, eventTime="2025-03-03T00:00:00Z"),
        )
    return event_ids


def count_listing_jobs(spark):
    """Return the number of parallel file listing jobs Spark has run so far."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_PARALLEL_LISTING_JOB_COUNT().getCount()
    )


def document(*event_ids, **fields):
    return json.dumps(
        {"Records": [{"eventID": event_id, **fields} for event_id in event_ids]},
        separators=(",", ":"),
    )


def test_each_run_loads_only_new_files_regardless_of_modification_time(deliver, load):
    first_document = document("a", "b", eventTime="2025-03-04T00:00:05Z")
    deliver("north/2025/03/04/first.json", first_document)
    assert_rows(load_status(load()), [(2, 2, at(5))])

    deliver("south/2025/03/04/copy.json.gz", first_document)
    os.utime(deliver("north/2020/01/01/restored.json", document("c")), (1.6e9, 1.6e9))
    assert_rows(load_status(load(max_files_per_batch=1)), [(5, 3, at(5))])
    assert_rows(load_status(load()), [(5, 3, at(5))])


def test_glob_pattern_restricts_file_listing(deliver, load):
    deliver("north/2025/03/04/a.json", document("march"))
    deliver("north/2025/02/04/a.json", document("february"))
    assert_rows(load(folders="*/2025/03/*").select("event_id"), [("march",)])


def test_malformed_lines_and_values_do_not_affect_valid_data(deliver, load):
    malformed_lines = (
        f"[{document('in an array')}]",
        f"{document('before junk')} junk",
        document("whole", "cut")[:-4],
    )
    deliver(
        "north/2025/03/04/a.json",
        *EDGE_CASE_LINES,
        *malformed_lines,
        document("good", eventTime="2025-03-04T00:00:00.5Z"),
    )
    deliver("north/2025/03/04/empty.json")
    events = load().select("event_id", "event_ts", "read_only")
    expected_ids = ("good", "wrong types", "beside bad elements", None, None)
    assert_rows(events, [(event_id, None, None) for event_id in expected_ids])


def test_nested_fields_are_preserved_and_renamed_at_every_depth(deliver, load):
    nested_fields = {
        "additionalEventData": {"MFAUsed": "No"},
        "requestParameters": {"Size": 5, "tags": {"k": [1, 2]}, "none": None},
        "resources": [{"ARN": "arn:a", "accountId": "007"}],
        "userIdentity": {"sessionContext": {"sessionIssuer": {"userName": "żaba"}}},
        "undeclared": 1,
    }
    deliver("north/2025/03/04/a.json", document("a", **nested_fields))
    events = load()
    assert len(events.columns) == 24
    issuer_column = "user_identity.session_context.session_issuer.user_name"
    assert collect_rows(
        events.select(
            "additional_event_data", "request_parameters", "resources", issuer_column
        )
    ) == [
        (
            '{"MFAUsed":"No"}',
            [("Size", "5"), ("tags", '{"k":[1,2]}'), ("none", None)],
            [{"arn": "arn:a", "account_id": "007", "type": None}],
            "żaba",
        )
    ]


def test_numbers_and_escapes_in_string_fields_are_preserved(deliver, load):
    numbers = [
        "1741075200.5",
        "1.10",
        "12345678901234567890.123",
        "1e400",
        "-0",
        "2E+3",
    ]
    strings = [
        r'"\u00e9\/ 1.50, \"2.0\"\n"',
        r'"\\u00e9 \\\u0041 \\uD83D\\uDE42\\"',
        r'"🙂 \ud83d\ude42"',
    ]
    values = [
        *numbers,
        *strings,
        *(f'{{"k\\u0041":[{value},true]}}' for value in numbers + strings),
        '["🙂"]',
    ]
    record_template = '{"Records":[{"eventID":"%d","additionalEventData":%s,"requestParameters":{"\\u0061":%s}},7]}'
    deliver(
        "north/2025/03/04/a.json",
        *(
            record_template % (index, value, value)
            for index, value in enumerate(values)
        ),
    )
    deliver(
        "north/2025/03/04/broken.json",
        r'{"Records":[{"eventID":"\uZZZZ"}]}',
        '{"Records":[{1.5:2.5}]}',
    )
    expected = [
        (str(index), json.loads(value) if value in strings else value)
        for index, value in enumerate(values)
    ]
    events = load()
    assert_rows(
        events.select("event_id", "additional_event_data"),
        expected + [(None, None)] * len(values),
    )
    assert_rows(
        map_entries(events).filter("entry_key = 'a'").select("event_id", "entry_value"),
        expected,
    )


def test_numeric_literals_and_version_strings_are_preserved_in_nested_json(
    deliver, load
):
    value_templates = (
        "[ %s ]",
        "[0,%s]",
        "[true,\t%s\t,null]",
        '{"k": %s }',
        '["[client/2.20]",%s]',
    )
    values = [
        template % number
        for template in value_templates
        for number in ("1.10", "-0", "-2.50E-3", "1e2", "7")
    ]
    record_template = '{"Records":[{"eventID":"%d","additionalEventData":%s}]}'
    deliver(
        "north/2025/03/04/a.json",
        *(record_template % indexed_value for indexed_value in enumerate(values)),
    )
    expected = [
        (str(index), "".join(value.split())) for index, value in enumerate(values)
    ]
    assert_rows(load().select("event_id", "additional_event_data"), expected)


def test_added_fields_are_backfilled_and_populated_by_later_loads(
    database, deliver, load, tmp_path
):
    def evolve_schema(**fields):
        return add_fields(
            database, str(tmp_path / "logs"), str(tmp_path / "checkpoint"), fields
        )

    same_id_lines = [
        document("twin", tlsDetails=details)
        for details in ({"version": "1.2"}, {"version": 1.3}, "flat", None)
    ]
    deliver(
        "north/2025/03/04/a b.json",
        *same_id_lines,
        same_id_lines[0],
        document("other", userIdentity={"actingFor": {"id": 1}}),
    )
    original_events = load()
    original_rows = collect_rows(original_events)
    deliver(
        "north/2025/03/05/later.json", document("twin", tlsDetails={"version": "1.0"})
    )
    table = evolve_schema(tls="tlsDetails.version", acting_for="userIdentity.actingFor")
    assert_rows(table.read().drop("tls", "acting_for"), original_rows)
    assert_rows(original_events, original_rows)
    assert collect_rows(
        evolve_schema(tls="tlsDetails.version").files()
    ) == collect_rows(table.files())
    with pytest.raises(ValueError, match="event_id"):
        evolve_schema(event_id="id")
    expected = [
        ("twin", version, None) for version in ("1.0", "1.2", "1.2", "1.3", None, None)
    ]
    assert_rows(
        load().select("event_id", "tls", "acting_for"),
        [*expected, ("other", None, '{"id":1}')],
    )


@pytest.mark.parametrize(
    "dies",
    ["before the rewrite", "before the switch", "before the archive is published"],
)
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, database, deliver, load, monkeypatch, dies
):
    old_line, new_line = (
        document(event_id, eventTime=f"2025-03-0{day}T00:00:00Z")
        for event_id, day in (("old", 3), ("new", 4))
    )
    deliver(
        "north/2025/03/04/a.json", old_line, old_line, new_line, document("timeless")
    )
    load(cluster=False)
    original_rewrite = Table._rewrite
    original_show = CatalogRegistration.show
    failure_patches = {
        "before the rewrite": (Table, "_rewrite", crash),
        "before the switch": (
            CatalogRegistration,
            "show",
            lambda self, version: (crash if version.number else original_show)(
                self, version
            ),
        ),
        "before the archive is published": (
            Table,
            "_rewrite",
            lambda *args: crash(original_rewrite(*args)),
        ),
    }
    with monkeypatch.context() as patch:
        patch.setattr(*failure_patches[dies])
        with pytest.raises(OSError, match="the job died"):
            archive_expired(database, at(0))

    archive = archive_expired(database, at(0))
    live_files = collect_rows(open_events(database).files())
    archive_expired(database, at(0))
    assert collect_rows(open_events(database).files()) == live_files
    assert spark.read.parquet(*(path for path, _ in live_files)).count() == 2
    deliver("north/2025/03/05/b.json", old_line)
    assert_rows(load().select("event_id"), [("new",), ("timeless",), ("old",)])
    assert_rows(archive.read().select("event_id"), [("old",), ("old",)])


def test_run_without_new_files_starts_no_listing_job(spark, backlog, deliver, load):
    load(cluster=False)
    # A restart lists the last batch's files again, so the backlog must be in an earlier batch.
    deliver("north/2025/03/05/a.json", document("last"))
    load(cluster=False)
    jobs_before = count_listing_jobs(spark)
    assert load(cluster=False).count() == len(backlog) + 1
    assert count_listing_jobs(spark) == jobs_before


def test_adding_fields_starts_no_listing_job(spark, database, backlog, load, tmp_path):
    load(cluster=False)
    jobs_before = count_listing_jobs(spark)
    table = add_fields(
        database,
        str(tmp_path / "logs"),
        str(tmp_path / "checkpoint"),
        {"copy": "eventID"},
    )
    assert count_listing_jobs(spark) == jobs_before
    assert_rows(table.read().select("event_id", "copy"), zip(backlog, backlog))


def test_load_after_archiving_starts_no_listing_job(
    spark, database, backlog, deliver, load
):
    load(cluster=False)
    deliver("north/2025/03/04/a.json", document("timeless"))
    load()
    jobs_before = count_listing_jobs(spark)
    archive = archive_expired(database, at(0))
    deliver("north/2025/03/05/a.json", document("new"))
    assert_rows(load(cluster=False).select("event_id"), [("timeless",), ("new",)])
    assert count_listing_jobs(spark) == jobs_before
    assert_rows(archive.read().select("event_id"), zip(backlog))


def test_large_batches_before_and_after_archiving_start_no_listing_job(
    spark, database, backlog, deliver, load
):
    jobs_before = count_listing_jobs(spark)
    load()
    archive = archive_expired(database, at(0))
    for event_id in backlog:
        deliver(f"north/2025/03/05/{event_id}.json", document(f"new {event_id}"))
    assert_rows(
        load(cluster=False).select("event_id"),
        [(f"new {event_id}",) for event_id in backlog],
    )
    assert_rows(archive.read().select("event_id"), zip(backlog))
    assert count_listing_jobs(spark) == jobs_before


def test_slow_file_systems_use_parallel_listing(spark, backlog, load, monkeypatch):
    monkeypatch.setattr("emberlake.sources.log_files.QUICK_FILE_SYSTEMS", ())
    jobs_before = count_listing_jobs(spark)
    assert_rows(load(cluster=False).select("event_id"), zip(backlog))
    assert count_listing_jobs(spark) == jobs_before + 1


def test_single_run_loads_entire_backlog_in_bounded_batches(
    database, backlog, load, monkeypatch
):
    monkeypatch.setattr(
        "emberlake.sources.log_files.FILES_PER_BATCH", 50, raising=False
    )
    assert_rows(load(cluster=False).select("event_id"), zip(backlog))
    batch_counts = (
        database.spark.read.parquet((database.folder / "events").path)
        .groupBy("batch_id")
        .count()
    )
    assert_rows(batch_counts, [(0, 50), (1, 50), (2, 20)])


def test_small_log_files_are_packed_into_few_partitions(spark, database, backlog, load):
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.maxPartitionBytes": "16m",
        },
    ):
        assert_rows(load(cluster=False).select("event_id"), zip(backlog))
    assert (
        open_events(database).files().count()
        <= 2 * spark.sparkContext.defaultParallelism
    )
