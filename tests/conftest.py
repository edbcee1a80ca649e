"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberlake.operators import blocks
from emberlake.plans.sensors.register import Register
from emberlake.session import build_session, session_settings
from emberlake.sources.schemas import (
    ENVELOPE_SCHEMA,
    LANDED_TABLE_SCHEMAS,
    READING_SCHEMA,
)
from emberlake.storage.catalog import Database
from emberlake.storage.folders import Folder
from emberlake.storage.scratch import create_scratch_database
from tests.awkward import build_edge_case_tables
from tests.support import NO_BROADCAST, FileStreamFeed, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Return a Spark session in UTC+05:45 to expose any dependence on local hours or dates."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        # Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "2g",
        "spark.log.level": "OFF",
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    return SparkSession.getActiveSession() or build_session(
        "tests", local_cores=4, settings=settings
    )


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return create_scratch_database(spark, "test")


@pytest.fixture(scope="session")
def register(spark: SparkSession) -> Register:
    """Return a registry with one location. Devices 1 and 2 accept 50 to 100 degrees; device 3 has no limits."""
    sensor_types = [
        (1, "probe", "Acme", 50.0, 100.0),
        (2, "prototype", None, None, None),
    ]
    return Register.from_rows(
        spark,
        [(1, 1, 10), (2, 1, 10), (3, 2, 10)],
        sensor_types,
        [(10, "Hall", "Oslo", 60.0, 10.75)],
    )


@pytest.fixture
def bus(spark: SparkSession, tmp_path: Path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path / "bus", ENVELOPE_SCHEMA)


@pytest.fixture
def readings(spark: SparkSession, tmp_path: Path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path / "readings", READING_SCHEMA)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span several tasks, as large inputs would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(params=["whole blocks", "slices"])
def any_slicing(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run the test with the default thresholds, then with ones that treat a block of a few rows as skewed."""
    if request.param == "slices":
        for name, value in {
            "PROBED_SHARE": 0.7,
            "SLICES_PER_TASK": 100,
            "MIN_SIGHTINGS_PER_SLICE": 2,
        }.items():
            monkeypatch.setattr(blocks, name, value)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate the loss of all executors by dropping cached blocks and shuffle output after every write."""
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = Folder.write_parquet

    def write_and_simulate_executor_loss(*args):
        original_write(*args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)

    monkeypatch.setattr(Folder, "write_parquet", write_and_simulate_executor_loss)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir: str) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table as a directory of two Parquet files and return the parent directory."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        for file_index in (0, 1):
            write_rows(
                folder / f"{name}.parquet" / f"{file_index}.parquet",
                rows[file_index::2],
                LANDED_TABLE_SCHEMAS[name],
            )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in LANDED_TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test against each set of landed tables, disabling broadcast joins for the edge-case set."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")
