"""Sessionization of events by key and inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import period_start, seconds_between
from emberlake.operators.joins import lookup, materialize_unless_small


def aggregate_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    *,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
    split_at_gap: bool = True,
) -> DataFrame:
    """Compute partial session aggregates, to be finalized by grouping on the key and ``start_ts``.

    Each row contains the ``by`` columns, the ``measures`` and ``end_ts``, the time of its last event.
    A gap longer than ``gap_seconds`` ends a session, as does a gap of exactly that length if
    ``split_at_gap`` is set. The key and time columns must not contain nulls.

    A time bucket as wide as the gap cannot span two sessions. Events are therefore pre-aggregated
    per bucket before the shuffle, and the number of buckets sorted per key is bounded by the time
    range, even for a hot key.
    """
    partials = materialize_unless_small(
        events.groupBy(
            key, period_start(time_col, gap_seconds).alias("_slot"), *by
        ).agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("end_ts"), *measures
        )
    )
    buckets = partials.groupBy(key, "_slot").agg(
        F.min("_first").alias("_first"), F.max("end_ts").alias("_last")
    )

    key_window = Window.partitionBy(key).orderBy("_slot")
    gap = seconds_between(F.lag("_last").over(key_window), "_first")
    is_new_session = gap.isNull() | (
        gap >= gap_seconds if split_at_gap else gap > gap_seconds
    )
    session_starts = buckets.select(
        key, "_slot", F.when(is_new_session, F.col("_first")).alias("start_ts")
    )
    session_starts = session_starts.withColumn(
        "start_ts", F.max("start_ts").over(key_window)
    )
    return lookup(partials, session_starts, [key, "_slot"]).drop("_slot", "_first")
