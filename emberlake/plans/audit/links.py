"""Blast radius analysis of a compromise, based on role chaining and shared source addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.documents import get_string_field
from emberlake.operators.graphs import connected_components, trace_roots
from emberlake.operators.joins import lookup
from emberlake.plans.audit.records import (
    call_counts,
    filter_direct_calls,
    summed_call_counts,
)
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize


def trace_granted_keys(records: DataFrame) -> DataFrame:
    """Trace each access key issued by ``AssumeRole`` to its parent key and the origin of its role chain.

    If a key has multiple parents, the smallest is used. Origin and hops are null where grants form a cycle.
    """
    caller_key = F.col("user_identity.access_key_id")
    is_grant = (
        (F.col("event_name") == "AssumeRole")
        & F.col("error_code").isNull()
        & caller_key.isNotNull()
    )
    granted_key = get_string_field(
        F.col("response_elements")["credentials"], "accessKeyId"
    )
    parents = (
        records.filter(is_grant)
        .groupBy(granted_key.alias("node"))
        .agg(F.min(caller_key).alias("parent"))
    )
    return trace_roots(parents.filter(F.col("node").isNotNull())).select(
        F.col("node").alias("access_key_id"),
        F.col("parent").alias("parent_key"),
        F.col("root").alias("origin_key"),
        F.col("hops").cast("int"),
    )


def role_chain_origins(records: DataFrame) -> DataFrame:
    """Return the lineage and call count of each temporary access key."""
    usage = records.groupBy("user_identity.access_key_id").agg(
        F.count("*").alias("call_count")
    )
    return (
        trace_granted_keys(records)
        .join(usage, "access_key_id", "left")
        .fillna(0, ["call_count"])
    )


def delegated_activity(records: DataFrame) -> DataFrame:
    """Aggregate calls made with temporary access keys by origin key and recipient account."""
    usage = records.groupBy("user_identity.access_key_id", "recipient_account_id").agg(
        *call_counts()
    )
    attributed = lookup(
        usage,
        trace_granted_keys(records).filter(F.col("origin_key").isNotNull()),
        "access_key_id",
    )
    return attributed.groupBy("origin_key", "recipient_account_id").agg(
        F.count("*").alias("key_count"),
        F.max("hops").alias("max_hops"),
        *summed_call_counts(),
    )


def linked_callers(records: DataFrame) -> DataFrame:
    """Assign each caller to a connected component based on shared source addresses.

    Callers sharing an address are linked only to its representative, the smallest principal ID. This
    yields the same components as linking every pair, with one edge per caller-address combination.
    """
    caller_addresses = materialize(
        filter_direct_calls(records)
        .select("principal_id", "source_ip_address")
        .distinct()
    )
    representatives = caller_addresses.groupBy("source_ip_address").agg(
        F.min("principal_id").alias("neighbour")
    )
    edges = lookup(
        caller_addresses, representatives, "source_ip_address"
    ).withColumnRenamed("principal_id", "node")

    represented_address_count = F.count_if(F.col("node") == F.col("neighbour")).alias(
        "addresses"
    )
    callers = materialize(
        edges.groupBy("node")
        .agg(represented_address_count)
        .join(connected_components(edges), "node", "left")
        .withColumn("group_id", F.coalesce("component", "node"))
    )
    group_stats = callers.groupBy("group_id").agg(
        F.count("*").alias("caller_count"), F.sum("addresses").alias("address_count")
    )
    return lookup(callers, group_stats, "group_id").select(
        F.col("node").alias("principal_id"), *group_stats.columns
    )


def audit_role_chain_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each temporary access key through its role chain to the origin key."""
    return role_chain_origins(read_landed(spark, data_dir, "audit_records"))


def audit_delegated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assumed-role activity by origin key and recipient account."""
    return delegated_activity(read_landed(spark, data_dir, "audit_records"))


def audit_linked_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of callers linked through shared source addresses."""
    return linked_callers(read_landed(spark, data_dir, "audit_records"))
