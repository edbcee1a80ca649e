"""Spark session setup and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on timestamps.
TIMESTAMP_STATISTICS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default Spark launches one listing task for every file or directory in a batch.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Up to this many paths are listed on the driver, without launching a job.
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"

COMMON_SETTINGS = {
    **TIMESTAMP_STATISTICS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries reuse code generated for earlier queries instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Use RocksDB because state for a large fleet outgrows the heap. Changelog checkpointing uploads only each batch's changes.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    LISTING_TASKS: "200",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Opening a local file is cheap, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "524288",
    # On a local disk, the default implementations spawn several shell processes for each file written.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "emberlake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session on the cluster configured by spark-submit, or in local mode with ``local_cores`` threads.

    The library also works with any other session; none of these settings affects results.
    """
    builder = SparkSession.builder.appName(app_name).config(map=COMMON_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores).config(
            LISTING_TASKS, local_cores
        )
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings in a ``with`` block. Streams started inside it retain the overrides."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
