"""Tests for table appends, rewrites and catalog registration, including recovery from mid-job failures."""

import os
from datetime import date
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberlake.session import session_settings
from emberlake.storage import batches
from emberlake.storage.attach import attach_tables, query_lake
from emberlake.storage.batches import REWRITE_WRITER_ID, BatchId
from emberlake.storage.catalog import Database, scan_folder
from emberlake.storage.folders import ConcurrentWriteError
from emberlake.storage.scratch import materialize, get_shared_folder
from emberlake.storage.table import WRITERS_PER_PARTITION, Table
from emberlake.storage.versions import CatalogRegistration
from emberlake.streaming.control import StreamGroup, await_termination
from emberlake.streaming.sinks import append_to_file_sink
from tests.support import (
    assert_rows,
    at,
    crash,
    get_file_ranges,
    make_dataframe,
    collect_rows,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
DAILY_SCHEMA = "day date, amount bigint"


@pytest.fixture
def table(spark, database):
    """Return a table with IDs 0 to 29, appended in three batches."""
    numbers_table = Table(database, "numbers", "id bigint")
    for batch_number in range(3):
        numbers_table.append(
            spark.range(batch_number, 30, 3), BatchId("writer", batch_number)
        )
    return numbers_table


def make_range_rows(end):
    return [(number,) for number in range(end)]


def add_up(stored, changes):
    return (
        stored.unionByName(changes).groupBy("day").agg(F.sum("amount").alias("amount"))
    )


def test_append_is_idempotent_across_compaction(spark, table):
    assert not table.append(spark.range(99), BatchId("writer", 2))
    table.compact()
    assert not table.append(spark.range(99), BatchId("writer", 2))
    assert table.append(spark.range(30, 32), BatchId("other", 2))
    assert_rows(table.read(), make_range_rows(32))


def test_failed_write_commits_no_rows_and_can_be_retried(spark, table):
    failing_df = spark.range(30, 40).select(
        F.when(F.col("id") < 39, F.col("id")).otherwise(F.raise_error(F.lit("bad")))
    )
    for write in (table.replace, lambda df: table.append(df, BatchId("writer", 3))):
        with pytest.raises(Exception, match="bad"):
            write(failing_df.toDF("id"))
        assert_rows(table.read(), make_range_rows(30))
    table.append(spark.range(30, 40), BatchId("writer", 3))
    assert_rows(table.read(), make_range_rows(40))


def test_next_job_completes_compaction_interrupted_before_catalog_update(
    database, table, monkeypatch
):
    def count_input_files():
        return table.read().select(F.input_file_name()).distinct().count()

    with monkeypatch.context() as patch:
        patch.setattr(CatalogRegistration, "show", crash)
        with pytest.raises(OSError):
            table.compact()
    assert_rows(table.read(), make_range_rows(30))
    assert count_input_files() > 1

    assert_rows(Table(database, "numbers", "id bigint").read(), make_range_rows(30))
    assert count_input_files() == 1


def test_query_planned_before_rewrite_reads_old_snapshot(spark, table):
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert_rows(snapshot_df, make_range_rows(30))
    assert_rows(table.read(), make_range_rows(5))


def test_compaction_respects_target_size_and_writes_disjoint_ranges(table):
    (total_bytes,) = table.files().agg(F.sum("length")).first()
    table.compact(["id"], target_bytes=total_bytes // 3 + 1)
    ranges = get_file_ranges(
        collect_rows(table.read().select("id", F.input_file_name()))
    )
    assert len(ranges) == table.files().count() == 3
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))
    assert_rows(table.read(), make_range_rows(30))


def test_compaction_is_incremental_unless_full_is_requested(spark, table):
    table.compact()
    initial_files = set(collect_rows(table.files()))
    table.append(spark.range(30, 40), table.next_batch("writer"))
    table.compact()
    assert (
        initial_files < set(collect_rows(table.files())) and table.files().count() == 2
    )
    table.compact(full=True)
    assert table.files().count() == 1
    assert_rows(table.read(), make_range_rows(40))


def test_stream_reads_each_row_exactly_once_across_compaction(spark, database, table):
    await_termination(append_to_file_sink(table.follow(), database, "received"))
    table.append(spark.range(30, 35), table.next_batch("writer"))
    table.compact(["id"])
    table.append(spark.range(35, 40), table.next_batch("writer"))
    await_termination(append_to_file_sink(table.follow(), database, "received"))
    assert_rows(database.read("received"), make_range_rows(40))
    assert_rows(table.read(), make_range_rows(40))


def test_stream_lists_only_unprocessed_batches_without_data_loss(
    spark, database, table, monkeypatch
):
    monkeypatch.setattr(batches, "RELISTED_BATCHES", 1)
    checkpoint = database.checkpoints / "received"
    table.append(spark.range(30, 32), BatchId("writer", 19))
    initial_query = append_to_file_sink(
        table.follow(checkpoint, max_bytes_per_batch=3000), database, "received"
    )
    await_termination(initial_query)
    assert len(initial_query.recentProgress) > 1

    new_batches = [
        ("writer", 20),
        ("writer", 100),
        ("write", 0),
        ("writers", 0),
        ("wrote", 7),
    ]
    for row_id, batch in enumerate(new_batches, 32):
        table.append(spark.range(row_id, row_id + 1, 1, 1), BatchId(*batch))
    await_termination(append_to_file_sink(table.follow(checkpoint), database, "listed"))
    assert_rows(database.read("listed"), make_range_rows(37)[32:])
    await_termination(
        append_to_file_sink(table.follow(checkpoint), database, "received")
    )
    assert_rows(database.read("received"), make_range_rows(37))


def test_stream_group_restarts_queries_after_batch_limit(database, table):
    trigger_intervals = iter(["50 milliseconds", None])
    with StreamGroup(
        lambda: append_to_file_sink(
            table.follow(), database, "received", next(trigger_intervals)
        )
    ) as streams:
        streams.wait(poll_seconds=0.1, batches_per_start=1)
    assert_rows(database.read("received"), make_range_rows(30))


def test_read_by_path_returns_each_appended_row_once_after_compaction(database, table):
    table.compact()
    assert_rows(
        scan_folder(database.folder / "numbers").select("id"), make_range_rows(30)
    )


def test_attach_registers_tables_from_folders_without_writing(spark, database, table):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(urlparse(database.folder.path).path).rglob("*")
        }

    table.compact()
    table.append(spark.range(30, 32), table.next_batch("writer"))
    Table(database, "empty", DAILY_SCHEMA, "day")
    await_termination(append_to_file_sink(table.follow(), database, "received"))
    initial_mtimes = get_mtimes()
    db_name = f"{database.name}_attached"
    assert attach_tables(spark, database.folder.path, db_name) == [
        "empty",
        "numbers",
        "received",
    ]
    assert_rows(
        query_lake(
            spark,
            database.folder.path,
            "FROM numbers JOIN received USING (id)",
            db_name,
        ),
        make_range_rows(32),
    )
    assert spark.table(f"{db_name}.empty").dtypes == [
        ("day", "date"),
        ("amount", "bigint"),
    ]
    assert (
        get_mtimes() == initial_mtimes and spark.catalog.currentDatabase() == "default"
    )


def test_retire_lists_only_superseded_folders_without_deleting_them(
    spark, database, table
):
    assert table.retire(retention_seconds=0) == []
    table.compact()
    table.append(spark.range(30, 32), table.next_batch("writer"))
    superseded_folders = [
        database.folder / "numbers" / BatchId("writer", batch_number).path
        for batch_number in range(3)
    ]
    assert table.retire(retention_seconds=0) == [
        folder.path for folder in superseded_folders
    ]
    assert all(folder.exists() for folder in superseded_folders)
    assert_rows(table.read(), make_range_rows(32))


def test_retire_respects_retention_period(spark, database, table):
    table.compact()
    table.append(spark.range(30, 32), table.next_batch("writer"))
    table.compact(full=True)
    assert table.retire() == []

    folder = database.folder / "numbers"
    os.utime(urlparse((folder / BatchId(REWRITE_WRITER_ID, 1).path).path).path, (0, 0))
    assert table.retire() == [
        (folder / BatchId("writer", batch_number).path).path
        for batch_number in range(3)
    ]
    assert_rows(table.read(), make_range_rows(32))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, database):
    totals_table = Table(
        database,
        "totals",
        DAILY_SCHEMA,
        "day",
        first_rows=make_dataframe(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA),
    )
    initial_files = set(collect_rows(totals_table.files()))
    for is_new in (True, False):
        assert (
            totals_table.upsert(
                make_dataframe(spark, [(TUESDAY, 5)], DAILY_SCHEMA),
                add_up,
                BatchId("fix"),
            )
            == is_new
        )
    assert_rows(totals_table.read(), [(MONDAY, 1), (TUESDAY, 7)])
    assert [
        "day=2025-03-03" in path
        for path, _ in initial_files & set(collect_rows(totals_table.files()))
    ] == [True]
    assert totals_table.next_batch("fix") == BatchId("fix", 1)


def test_upsert_preserves_appended_rows_in_other_partitions(spark, database):
    totals_table = Table(database, "totals", DAILY_SCHEMA, "day")
    totals_table.append(
        make_dataframe(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA),
        BatchId("stream"),
    )
    totals_table.upsert(
        make_dataframe(spark, [(TUESDAY, 5)], DAILY_SCHEMA), add_up, BatchId("fix")
    )
    assert_rows(totals_table.read(), [(MONDAY, 1), (TUESDAY, 7)])


def test_partitioned_write_limits_files_per_partition(spark, database):
    df = spark.range(0, 400, 1, 40).withColumn("bucket", F.col("id") % 2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        partitioned_table = Table(
            database, "bucketed", df.schema, "bucket", first_rows=df
        )
    assert partitioned_table.files().count() <= 2 * WRITERS_PER_PARTITION
    assert_rows(partitioned_table.read().select("id"), make_range_rows(400))


def test_table_is_registered_in_new_database_from_existing_folder(
    spark, database, table
):
    table.compact()
    table.append(spark.range(30, 32), table.next_batch("writer"))
    new_database = Database.create(
        spark, f"{database.name}_fresh", database.folder.path
    )
    Table(new_database, "numbers", "id bigint")
    assert_rows(
        spark.sql(f"SELECT * FROM {new_database.name}.numbers"), make_range_rows(32)
    )


def test_table_rejects_schema_mismatch(database):
    Table(database, "numbers", "id bigint")
    with pytest.raises(ValueError, match="other columns"):
        Table(database, "numbers", "id string")


def test_concurrent_publish_rejects_second_commit(database):
    with pytest.raises(ConcurrentWriteError), database.folder.publishing(
        "result"
    ) as slow_staging_folder:
        slow_staging_folder.write_text("who", "slow")
        with database.folder.publishing("result") as fast_staging_folder:
            fast_staging_folder.write_text("who", "fast")
    assert (database.folder / "result").read_text("who") == "fast"


def test_timestamps_have_parquet_statistics_for_file_skipping(spark, database):
    timestamps_df = make_dataframe(
        spark, [(at(0),), (at(9),)], "time timestamp"
    ).coalesce(1)
    ((path, _),) = collect_rows(
        Table(database, "times", timestamps_df.schema, first_rows=timestamps_df).files()
    )
    statistics = pq.read_metadata(urlparse(path).path).row_group(0).column(0).statistics
    assert (statistics.min, statistics.max) == (at(0), at(9))


def test_supports_paths_with_spaces_and_quotes(spark, tmp_path):
    database = Database.create(spark, "odd_path", str(tmp_path / "it's a lake"))
    numbers_table = Table(database, "numbers", "id bigint")
    numbers_table.append(spark.range(3), BatchId("writer"))
    numbers_table.compact()
    assert_rows(numbers_table.read(), make_range_rows(3))


def test_registered_parquet_folder_is_queryable_by_unqualified_name_and_path(
    spark, database
):
    folder = database.folder / "plain"
    folder.write_parquet(spark.range(3))
    database.register_folder("plain", folder)
    database.use()
    try:
        assert_rows(spark.sql("SELECT * FROM plain"), make_range_rows(3))
    finally:
        spark.sql("USE default")
    assert_rows(scan_folder(folder), make_range_rows(3))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))
        for file in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_compaction_sorts_highly_compressible_data_across_multiple_tasks(
    spark, database, monkeypatch
):
    monkeypatch.setattr(
        "emberlake.operators.layout.VALUES_PER_SORT", 3000, raising=False
    )
    table = Table(
        database, "alike", "id bigint, place struct<city: string, hall: string>"
    )
    place_col = F.struct(F.lit("Oslo").alias("city"), F.lit("Hall").alias("hall"))
    table.append(spark.range(10_000).withColumn("place", place_col), BatchId("writer"))
    table.compact(["id"])
    id_file_pairs = collect_rows(table.read().select("id", F.input_file_name()))
    assert sorted(row_id for row_id, _ in id_file_pairs) == list(range(10_000))
    ranges = get_file_ranges(id_file_pairs)
    assert len(ranges) == 10 and all(
        max_id - min_id < 2000 for min_id, max_id in ranges
    )
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))
