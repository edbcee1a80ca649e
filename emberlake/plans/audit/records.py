"""Parsing of audit logs into one row per record, plus filters and aggregates shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from emberlake.functions.documents import parse_preserving_literals, parse_object
from emberlake.functions.times import parse_utc_second
from emberlake.sources.schemas import (
    AUDIT_RECORD_SCHEMA,
    build_audit_document_schema,
    to_snake_case_schema,
)

EVENT_SCHEMA = StructType(
    [
        StructField("event_ts", TimestampType()),
        *to_snake_case_schema(AUDIT_RECORD_SCHEMA),
    ]
)


def log_lines(content: Column) -> Column:
    """Split a log file's content into non-blank lines."""
    return F.filter(F.split(content, "\n"), lambda line: line.rlike(r"\S"))


def parse_records(line: Column, record_schema: StructType | MapType) -> Column:
    """Parse a line's ``Records`` array; return null if it is missing or the line is not a complete JSON object.

    A single non-object element makes the typed parse fail for the whole array. Only then are the
    elements parsed individually, so the invalid element becomes null and the others are preserved.
    Numbers and nested JSON in string fields keep their original text, apart from whitespace.
    """

    def parse(text: Column) -> Column:
        elements = parse_object(text, build_audit_document_schema(StringType()))[
            "Records"
        ]
        return F.coalesce(
            parse_object(text, build_audit_document_schema(record_schema))["Records"],
            F.transform(elements, lambda element: parse_object(element, record_schema)),
        )

    return parse_preserving_literals(line, parse, ArrayType(record_schema))


def explode_records(files: DataFrame, record_schema: StructType | MapType) -> DataFrame:
    """A row per ``record`` in each file's ``content``, beside the file's other columns."""
    lines = files.withColumn("content", F.explode(log_lines(F.col("content"))))
    return lines.withColumn(
        "record", F.explode(parse_records(F.col("content"), record_schema))
    ).drop("content")


def records_in_files(files: DataFrame, *keys: str) -> DataFrame:
    """Parse a batch or stream of log files into snake_case record columns, keeping the file metadata.

    Pass only the required JSON ``keys`` to let the parser skip all other fields.
    """
    record_schema = (
        StructType([AUDIT_RECORD_SCHEMA[key] for key in keys])
        if keys
        else AUDIT_RECORD_SCHEMA
    )
    return expand_record_struct(explode_records(files, record_schema))


def expand_record_struct(df: DataFrame) -> DataFrame:
    """Expand the ``record`` struct into columns, recursively converting field names to snake_case."""
    renamed = F.col("record").cast(to_snake_case_schema(df.schema["record"].dataType))
    return df.withColumn("record", renamed).select("*", "record.*").drop("record")


def with_event_ts(records: DataFrame) -> DataFrame:
    """Add ``event_ts``, which is null unless ``event_time`` is a whole-second UTC timestamp. Keep all rows."""
    return records.withColumn("event_ts", parse_utc_second(F.col("event_time")))


def filter_timestamped_records(records: DataFrame) -> DataFrame:
    """Add ``event_ts`` and drop records without a valid timestamp."""
    return with_event_ts(records).filter(F.col("event_ts").isNotNull())


def with_caller(records: DataFrame) -> DataFrame:
    """Add the caller's ``principal_id`` and drop records where it is null."""
    with_principal = records.withColumn(
        "principal_id", F.col("user_identity.principal_id")
    )
    return with_principal.filter(F.col("principal_id").isNotNull())


def filter_direct_calls(records: DataFrame) -> DataFrame:
    """Keep records whose source IP belongs to the caller rather than a service acting on its behalf."""
    is_direct = (
        F.col("source_ip_address").isNotNull()
        & F.col("user_identity.invoked_by").isNull()
    )
    return with_caller(records).filter(is_direct)


def call_counts() -> list[Column]:
    """Return aggregates counting total, failed and write calls. A null ``read_only`` is not a write."""
    return [
        F.count("*").alias("call_count"),
        F.count("error_code").alias("error_count"),
        F.count_if(~F.col("read_only")).alias("write_count"),
    ]


def summed_call_counts() -> list[Column]:
    """Return aggregates that roll up ``call_counts`` from finer-grained groups."""
    return [
        F.sum(name).alias(name) for name in ("call_count", "error_count", "write_count")
    ]


def error_share() -> Column:
    """Return an aggregate for the fraction of calls that failed."""
    return (F.count("error_code") / F.count("*")).alias("error_share")
