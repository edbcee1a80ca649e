"""Helpers for building small tables and streams, and for comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.plans.specifications import expand_sql_references
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS

START = datetime(2025, 3, 4, tzinfo=timezone.utc)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_reading(
    device_id: int | None, seconds: float, temperature: float, delay: float = 0
) -> tuple:
    """Build a landed reading that arrives ``delay`` seconds after its event time."""
    return device_id, at(seconds), temperature, at(seconds + delay)


def payload(device_id: object, seconds: float, temperature: object) -> str:
    """Build a JSON payload in the format sent by devices."""
    timestamp = f"{at(seconds):%Y-%m-%d %H:%M:%S.%f}"
    return json.dumps(
        {"timestamp": timestamp, "deviceId": device_id, "temperature": temperature}
    )


def make_envelope(
    sequence_number: int, data: str | bytes | None, seconds: float = 0
) -> tuple:
    """Build a bus message that arrives ``seconds`` after ``START``."""
    return (
        sequence_number,
        "shard-0",
        "gateway",
        at(seconds),
        data.encode() if isinstance(data, str) else data,
    )


def crash(*_arguments: object) -> None:
    """Raise ``OSError`` to simulate a job failure at a patched step."""
    raise OSError("the job died")


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_rows(
    path: Path, rows: Iterable[tuple | dict], schema: StructType | str
) -> None:
    """Write one Parquet file atomically, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


class FileStreamFeed:
    """A directory-backed streaming source that writes one Parquet file per ``deliver`` call."""

    def __init__(
        self, spark: SparkSession, directory: Path, schema: StructType | str
    ) -> None:
        directory.mkdir(parents=True, exist_ok=True)
        self.path = str(directory)
        self.stream = spark.readStream.schema(schema).parquet(self.path)
        self._schema = schema
        self._files = (directory / f"{index}.parquet" for index in count())

    def deliver(self, *rows: tuple | dict) -> Path:
        path = next(self._files)
        write_rows(path, rows, self._schema)
        return path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences caused by summation order."""
    actual = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in embedded DuckDB with the landed tables registered as views."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_sql_rows(domain: str, statement: str, data_dir: str | Path) -> list[tuple]:
    """Return a statement's rows after expanding ``{{name}}`` references to the domain's SQL specifications."""
    return collect_rows(run_sql(expand_sql_references(domain, statement), data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, numeric types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert (
        expected.num_rows or not run_sql("FROM sensors", data_dir).num_rows
    ), "the tables hold no such case"
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    expected = expected.select(actual.column_names)
    for found, wanted in zip(actual.schema, expected.schema, strict=True):
        if pa.types.is_integer(wanted.type) or pa.types.is_floating(wanted.type):
            assert found.type == wanted.type, found.name
    assert_rows(actual, collect_rows(expected))


def mean_file_scan_fraction(rows: Sequence[tuple[object, str]]) -> float:
    """Given ``(value, file)`` rows, return the mean fraction of files whose min/max range covers a row's value."""
    ranges = get_file_ranges(rows)
    hits = sum(
        min_value <= value <= max_value
        for value, _ in rows
        for min_value, max_value in ranges
    )
    return hits / len(rows) / len(ranges)


def get_file_ranges(rows: Iterable[tuple[object, str]]) -> list[tuple]:
    """Given ``(value, file)`` rows, return each file's ``(min, max)`` in ascending order, ignoring nulls."""
    values_by_file: dict[str, list] = {}
    for value, file in rows:
        if value is not None:
            values_by_file.setdefault(file, []).append(value)
    return sorted((min(values), max(values)) for values in values_by_file.values())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows: Iterable[tuple | dict], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
