"""Readers for landed tables at ``<data_dir>/<table_name>.parquet``, each a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.sources.files import create_file_stream_reader
from emberlake.sources.schemas import LANDED_TABLE_SCHEMAS


def read_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table as a batch DataFrame."""
    return spark.read.schema(LANDED_TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table as a stream whose first micro-batch contains all existing files."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    # A glob may match nothing, so call the batch reader first to fail fast on a missing table.
    schema = read_landed(spark, data_dir, table_name).schema
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )
