"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Results are lazy and go on reading what is stored here, so nothing is removed. All of it lies in one
subfolder, ``emberlake``, to which a storage lifecycle rule can be applied.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import session_settings, get_shuffle_partitions
from emberlake.storage.catalog import Database
from emberlake.storage.folders import Folder

# Narrow data (keys, counts, edges) is smaller than its source rows by at least this factor.
TASKS_PER_NARROW_FILE = 16


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the library's checkpoint subdirectory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberlake-"))
        path = sc.getCheckpointDir()
    return Folder.at(spark, path) / "emberlake"


def create_scratch_database(spark: SparkSession, prefix: str) -> Database:
    """Create a uniquely named database to isolate the tables and checkpoints of a one-off run."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    return Database.create(spark, name, (get_shared_folder(spark) / name).path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    The result survives executor loss, has truncated lineage, and provides size statistics that
    let downstream joins decide whether to broadcast.
    """
    folder = get_shared_folder(rows.sparkSession) / f"step_{uuid.uuid4().hex}"
    folder.write_parquet(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize narrow data (keys, counts, edges) without writing a small file per task.

    Upstream parallelism is preserved: only the output is repartitioned, to at least one writer per core.
    Each task's entire output goes to one writer, so task retries cannot lose or duplicate rows.
    """
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    num_writers = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_tasks // TASKS_PER_NARROW_FILE,
    )
    should_repartition = num_tasks > 2 * num_writers
    return materialize(
        rows.repartitionById(num_writers, F.spark_partition_id())
        if should_repartition
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    # Compression costs more than it saves for data that is only read twice before being unpersisted.
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
