"""Data quality checks on delivered log files, covering issues that ingestion silently ignores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.functions.documents import parse_object
from emberlake.functions.times import (
    MINUTE,
    parse_utc_second,
    seconds_between,
    utc_date,
)
from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.plans.audit.records import (
    explode_records,
    log_lines,
    parse_records,
    records_in_files,
    filter_timestamped_records,
)
from emberlake.sources.landed import read_landed
from emberlake.sources.schemas import (
    AUDIT_RECORD_SCHEMA,
    CALLER_IDENTITY_SCHEMA,
    TEXT_MAP,
    build_json_struct,
)


def file_findings(files: DataFrame) -> DataFrame:
    """Count invalid lines and timestamps per file, and link duplicate files to their first delivery."""
    line = F.col("line")
    records = F.col("records")
    file_cols = ["file_path", "delivered_ts", "digest"]
    hashed_files = files.withColumn("digest", F.sha2("content", 256))
    lines = hashed_files.select(
        *file_cols, F.explode_outer(log_lines(F.col("content"))).alias("line")
    )
    lines = lines.withColumn(
        "records", parse_records(line, build_json_struct("eventTime"))
    )
    line_status = (
        F.when(line.isNull(), None)
        .when(F.array_size(records) > 0, "records")
        .when(parse_object(line, build_json_struct("Records")).isNull(), "broken")
        .otherwise("recordless")
    )
    invalid_time_records = F.filter(
        records, lambda record: parse_utc_second(record["eventTime"]).isNull()
    )
    counts = materialize_unless_small(
        lines.withColumn("kind", line_status)
        .groupBy(file_cols)
        .agg(
            F.count("kind").alias("line_count"),
            F.count_if(F.col("kind") == "broken").alias("broken_lines"),
            F.count_if(F.col("kind") == "recordless").alias("recordless_lines"),
            F.zeroifnull(F.sum(F.array_size(records))).alias("record_count"),
            F.zeroifnull(F.sum(F.array_size(invalid_time_records))).alias(
                "bad_time_records"
            ),
        )
    )

    originals = (
        counts.groupBy("digest")
        .agg(
            F.min(F.struct("delivered_ts", "file_path")).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
        .select("digest", F.col("first.file_path").alias("original"))
    )
    duplicate_of = F.when(F.col("record_count") > 0, F.nullif("original", "file_path"))
    findings = lookup(counts, originals, "digest", "left").withColumn(
        "copy_of", duplicate_of
    )
    return findings.drop("delivered_ts", "digest", "original")


def undeclared_keys(files: DataFrame) -> DataFrame:
    """Find record and ``userIdentity`` keys missing from the schema, with their first delivery time."""

    def find_unknown_keys(parent: str, keys: Column, schema: StructType) -> Column:
        unknown_keys = F.array_except(keys, F.lit(schema.names))
        return F.struct(F.lit(parent).alias("parent"), unknown_keys.alias("json_keys"))

    record = F.col("record")
    keys_by_parent = F.array(
        find_unknown_keys("record", F.map_keys(record), AUDIT_RECORD_SCHEMA),
        find_unknown_keys(
            "userIdentity",
            F.json_object_keys(record["userIdentity"]),
            CALLER_IDENTITY_SCHEMA,
        ),
    )
    return (
        explode_records(files, TEXT_MAP)
        .select("file_path", "delivered_ts", F.inline(keys_by_parent))
        .withColumn("json_key", F.explode("json_keys"))
        .groupBy("parent", "json_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("delivered_ts").alias("first_delivered"),
        )
    )


def delivery_lags(
    files: DataFrame, allowed_lateness_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Summarize the lag from event time to file delivery, per region and UTC delivery date."""
    lag = seconds_between("event_ts", "delivered_ts")
    return (
        filter_timestamped_records(records_in_files(files, "eventTime", "awsRegion"))
        .groupBy("aws_region", utc_date("delivered_ts").alias("delivery_date"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(lag > allowed_lateness_seconds).alias("late_records"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def audit_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data in each delivered log file that ingestion would silently skip or duplicate."""
    return file_findings(read_landed(spark, data_dir, "audit_files"))


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: new keys from the provider that have no column in the table."""
    return undeclared_keys(read_landed(spark, data_dir, "audit_files"))


def audit_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag per region, for tuning the monitors' allowed lateness."""
    return delivery_lags(read_landed(spark, data_dir, "audit_files"))
