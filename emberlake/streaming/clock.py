"""Shifted event time for the watermarks that finalize windows and evict state.

Spark's initial watermark is the Unix epoch, so an event from a device whose clock was reset to before 1970
would immediately count as late. Watermarks therefore use event time shifted forward by 2,000 years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import DAY, add_seconds

CLOCK_COLUMN = "_clock"
LEAD_YEARS = 2000

# Each 400-year Gregorian cycle has exactly 146,097 days.
LEAD_SECONDS = LEAD_YEARS // 400 * 146_097 * DAY


def with_watermark_clock(
    df: DataFrame, time_col: str, lateness_seconds: int
) -> DataFrame:
    """Drop rows with a null event time and add ``CLOCK_COLUMN``, with a watermark if ``df`` is streaming."""
    shifted_df = df.filter(F.col(time_col).isNotNull()).withColumn(
        CLOCK_COLUMN, add_seconds(time_col, LEAD_SECONDS)
    )
    return (
        shifted_df.withWatermark(CLOCK_COLUMN, f"{lateness_seconds} seconds")
        if df.isStreaming
        else shifted_df
    )


def to_event_time(shifted_time: Column | str) -> Column:
    """Convert a shifted timestamp back to event time."""
    return add_seconds(shifted_time, -LEAD_SECONDS)


def aggregate_windows(
    shifted_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    window_seconds: int,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate over epoch-aligned windows, returning ``window_start``, ``window_end``, the keys and the aggregates."""
    slide = slide_seconds or window_seconds
    window = F.window(
        CLOCK_COLUMN,
        f"{window_seconds} seconds",
        f"{slide} seconds",
        f"{LEAD_SECONDS % slide} seconds",
    )
    aggregated_df = shifted_df.groupBy(window, *keys).agg(*agg_exprs)
    bounds = (
        to_event_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return aggregated_df.select(*bounds, *aggregated_df.columns[1:])
