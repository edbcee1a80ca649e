"""Reports on resource changes and cross-account access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.plans.audit.records import filter_timestamped_records
from emberlake.sources.landed import read_landed


def last_changes(records: DataFrame) -> DataFrame:
    """Return the number of successful writes to each resource and the details of the latest one."""
    changes = filter_timestamped_records(records).filter(
        ~F.col("read_only") & F.col("error_code").isNull()
    )
    change = F.struct(
        F.col("event_ts").alias("last_ts"),
        "event_id",
        "event_name",
        "user_identity.principal_id",
    )
    return (
        changes.select(
            F.explode(F.array_distinct("resources.arn")).alias("arn"),
            change.alias("change"),
        )
        .filter(F.col("arn").isNotNull())
        .groupBy("arn")
        .agg(F.count("*").alias("change_count"), F.max("change").alias("last"))
        .select("arn", "change_count", "last.*")
    )


def cross_account_access(records: DataFrame) -> DataFrame:
    """Aggregate cross-account actions by caller account and resource owner account.

    Both accounts log the action with the same ``shared_event_id``, so counts are deduplicated on that ID.
    """
    accesses = records.select(
        F.col("user_identity.account_id").alias("caller_account"),
        "user_identity.principal_id",
        F.coalesce("shared_event_id", "event_id").alias("action_id"),
        "error_code",
        F.inline("resources"),
    ).withColumnRenamed("account_id", "owner_account")
    failed_action_id = F.when(F.col("error_code").isNotNull(), F.col("action_id"))
    return (
        accesses.filter(
            F.col("action_id").isNotNull()
            & (F.col("caller_account") != F.col("owner_account"))
        )
        .groupBy("caller_account", "owner_account")
        .agg(
            F.count_distinct("action_id").alias("action_count"),
            F.count_distinct(failed_action_id).alias("failed_actions"),
            F.count_distinct("arn").alias("resource_count"),
            F.count_distinct("principal_id").alias("caller_count"),
        )
    )


def audit_resource_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who last changed each resource, when and with which action."""
    return last_changes(read_landed(spark, data_dir, "audit_records"))


def audit_cross_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts access resources owned by other accounts."""
    return cross_account_access(read_landed(spark, data_dir, "audit_records"))
