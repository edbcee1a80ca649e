"""Message bus source, backed by a landing directory of Parquet files containing message envelopes.

The sensor jobs accept any stream with the columns of ``ENVELOPE_SCHEMA``, so a broker connector can
replace this source after a ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.joins import lookup
from emberlake.sources.files import create_file_stream_reader
from emberlake.sources.schemas import ENVELOPE_SCHEMA
from emberlake.storage.folders import Folder

_START_POSITIONS = "start_positions"


def stream_messages(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream every message on the bus, oldest files first."""
    return (
        create_file_stream_reader(spark, max_bytes_per_batch)
        .schema(ENVELOPE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_new_messages(
    spark: SparkSession,
    path: str,
    consumer_dir: Folder,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the messages after each shard's latest offset at the time this consumer first starts.

    Shards added later are read from the beginning. The starting offsets are persisted in
    ``consumer_dir``, so a restart does not skip messages that arrived while the job was down.
    """
    if not (consumer_dir / _START_POSITIONS).exists():
        backlog = (
            spark.read.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        with consumer_dir.publishing(_START_POSITIONS) as staging_dir:
            staging_dir.write_parquet(
                backlog.groupBy("shard_id").agg(
                    F.max("sequence_number").alias("last_skipped")
                )
            )

    starting_offsets = spark.read.schema(
        "shard_id string, last_skipped bigint"
    ).parquet((consumer_dir / _START_POSITIONS).path)
    messages = stream_messages(spark, path, max_bytes_per_batch)
    is_new = F.coalesce(F.col("sequence_number") > F.col("last_skipped"), F.lit(True))
    return (
        lookup(messages, starting_offsets, "shard_id", "left")
        .filter(is_new)
        .select(messages.columns)
    )
