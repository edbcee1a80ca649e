"""Tests that results stay correct after task failures and the loss of executor blocks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from emberlake.plans.queries import discover_queries
from emberlake.plans.specifications import load_sql_specification
from emberlake.storage.batches import BatchId
from emberlake.storage.table import Table
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    ("name", "domain", "statement"),
    [
        ("sensor_end_to_end", "sensors", "closed_message_windows"),
        ("sensor_stream_fault_context", "sensors", "fault_context"),
        ("audit_role_chain_origin", "audit", "role_chain_origins"),
        ("audit_linked_callers", "audit", "linked_callers"),
    ],
)
def test_queries_tolerate_executor_loss_between_steps(
    spark, awkward_dir, losing_executors, name, domain, statement
):
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        load_sql_specification(domain, statement),
        awkward_dir,
    )


def test_task_retry_after_partial_write_stores_each_row_exactly_once(spark, database):
    @F.udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the task died")
        return row_id

    table = Table(database, "numbers", "id bigint")
    table.append(
        spark.range(0, 1000, 1, 2).select(fail_on_first_attempt("id").alias("id")),
        BatchId("writer"),
    )
    assert_rows(table.read(), [(row_id,) for row_id in range(1000)])
