"""Gaps-and-islands detection: runs of consecutive rows with the same label."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberlake.functions.times import seconds_between


def collapse_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    label_col: str,
    *,
    then_by: Sequence[str] = (),
    max_gap_seconds: float | None = None,
    min_length: int = 1,
    extremes_of: str | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same label, per key and in time order.

    The result contains the key, the label, ``start_ts``, ``end_ts`` and ``length``, plus the ``lowest``
    and ``highest`` values of ``extremes_of`` if given. ``then_by`` breaks timestamp ties; rows that
    still tie are duplicates and count once. A run ends at a gap longer than ``max_gap_seconds`` or
    at a row with a null label, which belongs to no run.

    The input must have the ``block`` column from ``with_sortable_blocks``. Runs are first detected
    within each block. Only a block's first and last runs can cross its boundaries, so at most two
    rows per block are shuffled to the task that merges a key's runs.
    """
    block_window = Window.partitionBy(key, "block").orderBy(time_col, *then_by)
    is_duplicate = reduce(
        and_,
        (
            F.col(c).eqNullSafe(F.lag(c).over(block_window))
            for c in (time_col, *then_by)
        ),
    )
    row_stats = {
        "start_ts": F.col(time_col),
        "end_ts": F.col(time_col),
        "length": F.when(is_duplicate, 0).otherwise(1),
    }
    agg_fns = {"start_ts": F.min, "end_ts": F.max, "length": F.sum}
    if extremes_of:
        row_stats |= {"lowest": F.col(extremes_of), "highest": F.col(extremes_of)}
        agg_fns |= {"lowest": F.min, "highest": F.max}
    measures = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    is_valid_run = F.col(label_col).isNotNull() & (F.col("length") >= min_length)
    is_boundary = F.col("_is_first") | F.col("_is_last")

    def continues_run(window: WindowSpec, end_col: str, start_col: str) -> Column:
        gap = seconds_between(F.lag(end_col).over(window), start_col)
        is_within_gap = (
            F.lit(True) if max_gap_seconds is None else gap <= max_gap_seconds
        )
        return is_within_gap & (F.col(label_col) == F.lag(label_col).over(window))

    flagged = df.withColumns(
        {
            "_is_first": F.lag(time_col).over(block_window).isNull(),
            "_is_last": F.lead(time_col).over(block_window).isNull(),
            "_follows_on": continues_run(block_window, time_col, time_col),
            "_may_go_on": F.col(label_col) == F.lead(label_col).over(block_window),
            **row_stats,
        }
    )
    # Most rows only terminate the previous run. Adjacent rows' flags now capture that, so drop them.
    candidates = flagged.filter(
        is_boundary | is_valid_run | F.col("_follows_on") | F.col("_may_go_on")
    )
    partial_runs = (
        _assign_group_ids(candidates, block_window, F.col("_follows_on"), "_piece")
        .groupBy(key, "block", "_piece", label_col)
        .agg(
            *measures,
            F.max("_is_first").alias("_is_first"),
            F.max("_is_last").alias("_is_last"),
        )
        .filter(is_boundary | is_valid_run)
    )

    # Salt complete runs by block; boundary runs share a null salt so they can be merged per key.
    salted = partial_runs.withColumn("_lane", F.when(~is_boundary, F.col("block")))
    merge_window = Window.partitionBy(key, "_lane").orderBy("block", "_piece")
    return (
        _assign_group_ids(
            salted,
            merge_window,
            F.col("_is_first") & continues_run(merge_window, "end_ts", "start_ts"),
            "_run",
        )
        .groupBy(key, "_lane", "_run", label_col)
        .agg(*measures)
        .filter(is_valid_run)
        .drop("_lane", "_run")
    )


def _assign_group_ids(
    df: DataFrame, window: WindowSpec, continues_group: Column, output_col: str
) -> DataFrame:
    flagged = df.withColumn(output_col, F.when(continues_group, 0).otherwise(1))
    return flagged.withColumn(output_col, F.sum(output_col).over(window))
