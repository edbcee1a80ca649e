"""Tests for materializing intermediate results in the shared scratch directory."""

from pyspark.sql import functions as F

from emberlake.session import session_settings
from emberlake.storage.scratch import materialize_narrow
from tests.support import assert_rows


def test_materialize_narrow_preserves_parallelism_and_packs_whole_partitions_into_fewer_files(
    spark,
):
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = 4 * num_cores
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_tasks)}):
        df = (
            spark.range(5000)
            .repartition(num_tasks, "id")
            .withColumn("task", F.spark_partition_id())
        )
        materialized_df = materialize_narrow(
            df.withColumn("number", F.monotonically_increasing_id())
        )
    assert_rows(materialized_df.select("id"), [(row_id,) for row_id in range(5000)])
    assert materialized_df.select("number").distinct().count() == 5000
    assert (
        materialized_df.select("task", "_metadata.file_name").distinct().count()
        == num_tasks
    )
    assert len(materialized_df.inputFiles()) == num_cores


def test_materialize_narrow_preserves_columns_of_empty_dataframe(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        materialized_df = materialize_narrow(
            spark.range(10).filter("id < 0").groupBy("id").count()
        )
    assert materialized_df.columns == ["id", "count"] and materialized_df.isEmpty()
