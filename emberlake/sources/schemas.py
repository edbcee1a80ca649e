"""Explicit schemas. Skipping schema inference saves a pass over the data and prevents schema drift."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
TEXT_MAP = MapType(TEXT, TEXT)


def build_json_struct(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a struct of string fields followed by explicitly typed fields."""
    field_types = dict.fromkeys(string_fields, TEXT) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def build_struct_from_paths(paths: Iterable[str]) -> StructType:
    """Build a nested struct with a string field at each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for key, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_key.setdefault(key, []).append(subpath)
    if any(
        any(subpaths) and not all(subpaths) for subpaths in subpaths_by_key.values()
    ):
        raise ValueError("a key cannot be read both as text and as an object")
    return build_json_struct(
        **{
            key: build_struct_from_paths(subpaths) if all(subpaths) else TEXT
            for key, subpaths in subpaths_by_key.items()
        }
    )


def to_snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``sourceIPAddress`` to ``source_ip_address``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def to_snake_case_schema(data_type: DataType) -> DataType:
    """Recursively convert field names to snake case. Casting a column to the result renames its fields."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_snake_case_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_json_struct(
            **{
                to_snake_case(field.name): to_snake_case_schema(field.dataType)
                for field in data_type
            }
        )
    return data_type


# Schemas for an audit record and its caller identity. Field names match the JSON keys in the log files.
CALLER_IDENTITY_SCHEMA = build_json_struct(
    accessKeyId=TEXT,
    accountId=TEXT,
    arn=TEXT,
    invokedBy=TEXT,
    principalId=TEXT,
    sessionContext=build_json_struct(
        attributes=build_json_struct("creationDate", "mfaAuthenticated"),
        sessionIssuer=build_json_struct(
            "accountId", "arn", "principalId", "type", "userName"
        ),
    ),
    type=TEXT,
    userName=TEXT,
    webIdFederationData=build_json_struct("federatedProvider", attributes=TEXT_MAP),
)
AUDIT_RECORD_SCHEMA = build_json_struct(
    additionalEventData=TEXT,
    apiVersion=TEXT,
    awsRegion=TEXT,
    errorCode=TEXT,
    errorMessage=TEXT,
    eventID=TEXT,
    eventName=TEXT,
    eventSource=TEXT,
    eventTime=TEXT,
    eventType=TEXT,
    eventVersion=TEXT,
    readOnly=BooleanType(),
    recipientAccountId=TEXT,
    requestID=TEXT,
    requestParameters=TEXT_MAP,
    resources=ArrayType(build_json_struct("ARN", "accountId", "type")),
    responseElements=TEXT_MAP,
    serviceEventDetails=TEXT_MAP,
    sharedEventID=TEXT,
    sourceIPAddress=TEXT,
    userAgent=TEXT,
    userIdentity=CALLER_IDENTITY_SCHEMA,
    vpcEndpointId=TEXT,
)


def build_audit_document_schema(
    record_type: DataType = AUDIT_RECORD_SCHEMA,
) -> StructType:
    """Build the schema of the JSON document on each line of an audit log file."""
    return build_json_struct(Records=ArrayType(record_type))


ENVELOPE_SCHEMA = "sequence_number bigint, shard_id string, partition_key string, arrival_ts timestamp, data binary"
READING_SCHEMA = (
    "device_id bigint, event_ts timestamp, temperature double, arrival_ts timestamp"
)

LANDED_TABLE_SCHEMAS: dict[str, StructType | str] = {
    "sensor_messages": ENVELOPE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
    "sensors": "device_id bigint, s_st_id bigint, l_id bigint",
    "sensor_types": (
        "st_id bigint, sensor_type string, manufacturer string, "
        "min_accept_temp double, max_accept_temp double"
    ),
    "locations": "l_id bigint, name string, city string, latitude float, longitude float",
    "audit_files": "file_path string, delivered_ts timestamp, content string",
    "audit_records": to_snake_case_schema(AUDIT_RECORD_SCHEMA),
}
