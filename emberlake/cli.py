"""Run the sensor and audit pipelines, table maintenance and built-in queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.times import DAY
from emberlake.plans.audit.ingest import open_events, run_audit_job
from emberlake.plans.audit.monitors import (
    open_key_usage,
    standard_rules,
    start_error_windows,
    start_findings,
    start_key_usage,
)
from emberlake.plans.audit.upkeep import add_fields, archive_expired
from emberlake.plans.queries import discover_queries
from emberlake.plans.sensors import monitors
from emberlake.plans.sensors.gold import MINUTE_WINDOWS, Windowing
from emberlake.plans.sensors.lakehouse import SensorLakehouse
from emberlake.plans.sensors.profile import open_profile_table, start_live_profile
from emberlake.plans.sensors.register import (
    LOCATIONS_TABLE,
    SENSORS_TABLE,
    Register,
    replace_dimension,
)
from emberlake.session import build_session
from emberlake.sources.bus import stream_messages, stream_new_messages
from emberlake.sources.log_files import ALL_FOLDERS
from emberlake.storage.attach import query_lake
from emberlake.storage.catalog import Database
from emberlake.storage.table import RETENTION_SECONDS, Table
from emberlake.streaming.control import StreamGroup, StreamStarter, await_termination

_REGISTER_HELP = "folder of the sensors, sensor_types and locations tables"
_INTERVAL_HELP = "time between batches; without it the streams catch up and end"
_BATCH_BYTES_HELP = "read a backlog in batches of this size"
_OUTPUT_HELP = "new Parquet folder for the result; without it the first rows are shown"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberlake").setLevel(logging.INFO)
    options.command(options)


def sensors_run(options: Namespace) -> None:
    """Process new bus messages through bronze, silver and gold, then stop."""
    spark = _get_spark_session(options)
    messages = stream_messages(spark, options.bus, options.max_bytes_per_batch)
    _build_lakehouse(options).run_once(messages, Register.read(spark, options.register))


def sensors_serve(options: Namespace) -> None:
    """Run the bronze, silver and gold streams continuously. The first run skips existing bus messages."""
    spark = _get_spark_session(options)
    lakehouse = _build_lakehouse(options)
    messages = stream_new_messages(
        spark, options.bus, lakehouse.database.checkpoints, options.max_bytes_per_batch
    )
    registry = Register.read(spark, options.register)
    with lakehouse.serve(messages, registry, options.interval) as service:
        service.wait()


def sensors_monitor(options: Namespace) -> None:
    """Run the monitoring streams on the bus, bronze and silver, each writing to its own table."""
    spark = _get_spark_session(options)
    lakehouse = _build_lakehouse(options)
    messages = stream_messages(spark, options.bus, options.max_bytes_per_batch)
    registry = Register.read(spark, options.register)
    database = lakehouse.database
    interval = options.interval
    bronze, silver = (
        partial(lakehouse.followed, layer.table)
        for layer in (lakehouse.bronze, lakehouse.silver)
    )
    clock_kwargs = {"max_clock_lead_seconds": options.max_clock_lead_seconds}
    starters = (
        lambda: start_live_profile(messages, database, interval),
        lambda: monitors.start_fault_context(
            messages, database, interval, **clock_kwargs
        ),
        lambda: monitors.start_dedup(
            bronze(by="distinct_readings"), database, interval, **clock_kwargs
        ),
        lambda: monitors.start_device_states(
            bronze(by="device_states"), registry, database, interval
        ),
        lambda: monitors.start_offline_alerts(
            bronze(by="offline_alerts"), database, interval, **clock_kwargs
        ),
        lambda: monitors.start_location_alarms(
            silver(by="location_alarms"), database, interval, **clock_kwargs
        ),
    )
    _run_monitors(options, starters)


def sensors_update_register(options: Namespace) -> None:
    """Overwrite the dimension tables. Changes apply to new readings; existing rows are not updated."""
    database = _database(options)
    for name, dimension_df in (
        Register.read(database.spark, options.register).dimensions().items()
    ):
        replace_dimension(database, name, dimension_df)


def sensors_replay(options: Namespace) -> None:
    """Replay recoverable readings from the error queue into bronze."""
    _build_lakehouse(options).bronze.replay_errors()


def sensors_recover(options: Namespace) -> None:
    """Backfill silver with previously unmatched readings whose sensors are now registered."""
    lakehouse = _build_lakehouse(options)
    for name in (SENSORS_TABLE, LOCATIONS_TABLE):
        Table.stored(lakehouse.database, name)
    lakehouse.recover_unmatched()


def sensors_rebuild(options: Namespace) -> None:
    """Recompute published gold windows from silver, including late-arriving readings."""
    _build_lakehouse(options).rebuild_gold(options.since)


def sensors_compact(options: Namespace) -> None:
    """Compact and cluster the files appended by the streams."""
    _build_lakehouse(options).compact(full=options.full)


def sensors_retire(options: Namespace) -> None:
    """Unregister superseded directories of the layer and monitor tables, and print their paths for deletion."""
    lakehouse = _build_lakehouse(options)
    tables = (
        layer.table for layer in (lakehouse.bronze, lakehouse.silver, lakehouse.gold)
    )
    _apply_retention(
        options,
        *tables,
        open_profile_table(lakehouse.database),
        monitors.open_device_states(lakehouse.database).table,
    )


def audit_load(options: Namespace) -> None:
    """Load new log files into the events table, clustered by time."""
    run_audit_job(
        _get_spark_session(options),
        options.logs,
        options.base,
        options.checkpoint,
        options.database,
        folders=options.folders,
        max_files_per_batch=options.max_files_per_batch,
    )


def audit_monitor(options: Namespace) -> None:
    """Stream the events table to compute hourly failure counts, usage per access key, and findings."""
    database = _database(options)

    def stream_events(consumer: str) -> DataFrame:
        return open_events(database).follow(
            database.checkpoints / consumer, options.max_bytes_per_batch
        )

    starters = (
        lambda: start_error_windows(
            stream_events(consumer="error_windows"), database, options.interval
        ),
        lambda: start_key_usage(
            stream_events(consumer="key_usage"), database, options.interval
        ),
        lambda: start_findings(
            stream_events(consumer="findings"),
            standard_rules(),
            database,
            options.interval,
        ),
    )
    _run_monitors(options, starters)


def audit_add_fields(options: Namespace) -> None:
    """Add columns to the events table and backfill existing records from their source files."""
    add_fields(
        _database(options), options.logs, options.checkpoint, dict(options.field)
    )


def audit_archive(options: Namespace) -> None:
    """Move events older than the retention period to the archive table."""
    archive_expired(
        _database(options),
        datetime.now(timezone.utc) - timedelta(days=options.keep_days),
    )


def audit_retire(options: Namespace) -> None:
    """Unregister superseded directories of the events and key usage tables, and print their paths for deletion."""
    database = _database(options)
    _apply_retention(options, open_events(database), open_key_usage(database).table)


def sql(options: Namespace) -> None:
    """Register the tables under a base directory and run a SQL query against them."""
    _write_or_show(
        query_lake(
            _get_spark_session(options),
            options.base,
            options.statement,
            options.database,
        ),
        options,
    )


def list_queries(_options: Namespace) -> None:
    """Print the name and description of each built-in query."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def run_query(options: Namespace) -> None:
    """Run a built-in query against the tables in a landing directory."""
    _write_or_show(
        discover_queries()[options.name](_get_spark_session(options), options.data),
        options,
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's name, and its docstring as help text."""
    parser = ArgumentParser(prog="emberlake", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run here rather than on spark-submit's cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    sensors = _sensor_options()
    bus = _bus_options()
    audit = _database_options("audit")
    add(sensors_run, sensors, bus)
    add(sensors_serve, sensors, bus).add_argument(
        "--interval", default="10 seconds", help="time between batches"
    )
    add(sensors_monitor, sensors, bus).add_argument("--interval", help=_INTERVAL_HELP)
    add(sensors_update_register, sensors).add_argument(
        "--register", required=True, help=_REGISTER_HELP
    )
    add(sensors_replay, sensors)
    add(sensors_recover, sensors)
    add(sensors_rebuild, sensors).add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to rebuild"
    )
    add(sensors_compact, sensors).add_argument(
        "--full", action="store_true", help="rewrite compacted files too"
    )
    add(sensors_retire, sensors, _retention_options())

    load_parser = add(audit_load, audit, _log_options())
    load_parser.add_argument(
        "--folders",
        default=ALL_FOLDERS,
        help="pattern that narrows the listing, as */2025/03/*",
    )
    load_parser.add_argument(
        "--max-files-per-batch",
        type=int,
        help="load a backlog in batches of this many files",
    )
    monitor_parser = add(audit_monitor, audit)
    monitor_parser.add_argument("--interval", help=_INTERVAL_HELP)
    monitor_parser.add_argument(
        "--max-bytes-per-batch", type=int, help=_BATCH_BYTES_HELP
    )
    add(audit_add_fields, audit, _log_options()).add_argument(
        "--field",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "PATH"),
        help="as tls tlsDetails.version",
    )
    add(audit_archive, audit).add_argument(
        "--keep-days", type=float, required=True, help="how long events stay live"
    )
    add(audit_retire, audit, _retention_options())

    sql_parser = add(sql, _database_options("lake"))
    sql_parser.add_argument(
        "statement",
        help="a query that names the tables directly, as SELECT * FROM gold",
    )
    sql_parser.add_argument("--output", help=_OUTPUT_HELP)
    add(list_queries)
    query_parser = add(run_query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="a name from list-queries",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the landed tables"
    )
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def _database_options(default_name: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--base", required=True, help="folder of the database")
    parser.add_argument(
        "--database",
        default=default_name,
        help="its name in the catalog (default: %(default)s)",
    )
    return parser


def _sensor_options() -> ArgumentParser:
    parser = _database_options("sensors")
    parser.add_argument(
        "--window-seconds",
        type=int,
        default=MINUTE_WINDOWS.seconds,
        help="width of gold's windows",
    )
    parser.add_argument(
        "--lateness-seconds",
        type=int,
        default=MINUTE_WINDOWS.lateness_seconds,
        help="how long a window stays open",
    )
    parser.add_argument(
        "--max-clock-lead-seconds",
        type=int,
        help="keep readings dated further ahead out of gold",
    )
    parser.add_argument(
        "--reject-nan",
        action="store_true",
        help="send NaN temperatures to the error queue",
    )
    return parser


def _bus_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--bus", required=True, help="folder in which Parquet files of envelopes land"
    )
    parser.add_argument("--register", required=True, help=_REGISTER_HELP)
    parser.add_argument("--max-bytes-per-batch", type=int, help=_BATCH_BYTES_HELP)
    return parser


def _log_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--logs", required=True, help="folder above region/year/month/day"
    )
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder that remembers which files were loaded",
    )
    return parser


def _retention_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    help_text = "how long superseded folders stay readable for slow streams (default: %(default)s)"
    parser.add_argument(
        "--retention-days", type=float, default=RETENTION_SECONDS / DAY, help=help_text
    )
    return parser


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _run_monitors(options: Namespace, starters: Iterable[StreamStarter]) -> None:
    with StreamGroup(*starters) as streams:
        if options.interval:
            streams.wait()
        else:
            for query in streams.queries:
                await_termination(query)


def _apply_retention(options: Namespace, *tables: Table) -> None:
    for table in tables:
        for path in table.retire(options.retention_days * DAY):
            print(path)


def _get_spark_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(local_cores=options.local)


def _database(options: Namespace) -> Database:
    return Database.create(_get_spark_session(options), options.database, options.base)


def _build_lakehouse(options: Namespace) -> SensorLakehouse:
    windowing = Windowing(
        options.window_seconds, options.lateness_seconds, options.max_clock_lead_seconds
    )
    return SensorLakehouse(
        _database(options),
        windowing,
        options.reject_nan,
        vars(options).get("max_bytes_per_batch"),
    )
