"""Flatten nested audit record fields into queryable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.plans.audit.records import records_in_files
from emberlake.sources.landed import read_landed

FREE_FORM_MAPS = {
    "request": "request_parameters",
    "response": "response_elements",
    "service": "service_event_details",
    "federation": "user_identity.web_id_federation_data.attributes",
}


def flat_identities(records: DataFrame) -> DataFrame:
    """Flatten ``user_identity`` into one column per leaf field. Fields of a missing struct are null."""
    identity = F.col("user_identity")
    session = identity["session_context"]
    identity_fields = (
        "principal_id",
        "arn",
        "account_id",
        "access_key_id",
        "user_name",
        "invoked_by",
    )
    issuer_fields = ("type", "principal_id", "arn", "account_id", "user_name")
    return records.select(
        "event_id",
        identity["type"].alias("identity_type"),
        *(identity[name].alias(name) for name in identity_fields),
        *(
            session["attributes"][name].alias(name)
            for name in ("creation_date", "mfa_authenticated")
        ),
        *(
            session["session_issuer"][name].alias(f"issuer_{name}")
            for name in issuer_fields
        ),
        "user_identity.web_id_federation_data.federated_provider",
    )


def map_entries(records: DataFrame) -> DataFrame:
    """Explode each record's free-form maps into one row per entry. Nested values remain JSON strings."""
    maps = [
        F.struct(F.lit(name).alias("map_name"), F.col(path).alias("entries"))
        for name, path in FREE_FORM_MAPS.items()
    ]
    return records.select("event_id", "event_name", F.inline(F.array(*maps))).select(
        "event_id",
        "event_name",
        "map_name",
        F.explode("entries").alias("entry_key", "entry_value"),
    )


def audit_identity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivered record's caller identity, including session issuer and federation fields."""
    files = read_landed(spark, data_dir, "audit_files")
    return flat_identities(records_in_files(files, "eventID", "userIdentity"))


def audit_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the request, response, service and federation maps of delivered records into key-value rows."""
    keys = (
        "eventID",
        "eventName",
        "requestParameters",
        "responseElements",
        "serviceEventDetails",
        "userIdentity",
    )
    return map_entries(
        records_in_files(read_landed(spark, data_dir, "audit_files"), *keys)
    )
