"""Readers for audit log files delivered under ``<region>/<year>/<month>/<day>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import LISTING_TASKS, LISTING_THRESHOLD, get_shuffle_partitions
from emberlake.sources.files import create_file_stream_reader
from emberlake.storage.checkpoints import source_file
from emberlake.storage.folders import Folder

ALL_FOLDERS = "*/*/*/*"

# Spark collects and plans all files in a batch at once, so a larger backlog is split into multiple batches.
FILES_PER_BATCH = 20_000

# The default open cost adds 4 MB per file, so each task reads only a few files and writes a tiny output file.
OPEN_COST_BYTES = 32 * 1024

# These file systems serve file sizes from memory. Object stores need an HTTP request per file.
QUICK_FILE_SYSTEMS = ("file:", "hdfs:", "viewfs:")


def log_file_settings(
    spark: SparkSession, path: str, dir_glob: str = ALL_FOLDERS
) -> dict[str, str]:
    """Return session settings tuned for listing and reading many small files in the matching directories.

    Spark needs the file listing on the driver and builds it twice whenever a stream starts. A listing job
    would send the full result back each time, so directories are listed on the driver. Spark then fetches the
    status of each file in a batch sequentially, and repeats this for the last batch on restart. A parallel job
    only pays off when these lookups are slow or a batch has more than ``FILES_PER_BATCH`` files.
    """
    root = Folder.at(spark, path)
    max_driver_lookups = (
        FILES_PER_BATCH if root.path.startswith(QUICK_FILE_SYSTEMS) else 0
    )
    return {
        LISTING_THRESHOLD: str(
            max(
                int(spark.conf.get(LISTING_THRESHOLD)),
                root.count(dir_glob),
                max_driver_lookups,
            )
        ),
        LISTING_TASKS: str(get_shuffle_partitions(spark)),
        # Each task reads files from across the cluster, so block locations are not worth fetching.
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    }


def stream_log_lines(
    spark: SparkSession,
    path: str,
    dir_glob: str = ALL_FOLDERS,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each ``line`` of new plain or compressed files. ``dir_glob`` limits the listing, e.g. ``*/2025/03/*``.

    Lines are read as text because Spark's JSON source would also extract records from malformed lines.
    """
    reader = create_file_stream_reader(spark).option(
        "maxFilesPerTrigger", max_files_per_batch or FILES_PER_BATCH
    )
    return reader.text(f"{path}/{dir_glob}", lineSep="\n").toDF("line")


def read_log_lines(
    spark: SparkSession, path: str, dir_glob: str = ALL_FOLDERS
) -> DataFrame:
    """Read the existing log files as a batch, returning each ``line`` with its source ``file``."""
    return spark.read.text(f"{path}/{dir_glob}", lineSep="\n").select(
        F.col("value").alias("line"), source_file()
    )
