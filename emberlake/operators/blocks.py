"""Partition each key's history into blocks small enough for one task to sort.

A block is a time bucket, which spreads a consistently hot key across tasks. Blocks that are still
too large are detected by sampling the input and split further. The sample affects only how the
work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import MINUTE, add_seconds, period_number
from emberlake.operators.joins import lookup, materialize_unless_small
from emberlake.session import get_shuffle_partitions
from emberlake.storage.scratch import materialize

PROBED_SHARE = 0.001

# A slice targets half the average rows per task, with a minimum of roughly 10,000 rows.
SLICES_PER_TASK = 2
MIN_SIGHTINGS_PER_SLICE = 10
MAX_CUTS = 1000


class SkewedBlocks:
    """Detect oversized blocks in ``df`` and split them into slices at quantiles of ``position``.

    The position may be a struct, such as a timestamp followed by tie-breaker columns.
    """

    def __init__(
        self, df: DataFrame, block_keys: Sequence[str], position: Column
    ) -> None:
        self._rows = df
        self._block = list(block_keys)
        self._position = position
        counts = (
            df.sample(PROBED_SHARE, seed=1)
            .groupBy(*block_keys, position.alias("_position"))
            .count()
        )
        target_size = counts.agg(F.sum("count")).scalar() / (
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        block_window = Window.partitionBy(*block_keys)
        running_count = F.col("_so_far")
        slice_size = F.col("_size")
        self._cuts = materialize(
            counts.withColumn(
                "_so_far", F.sum("count").over(block_window.orderBy("_position"))
            )
            .withColumn("_size", F.sum("count").over(block_window) / MAX_CUTS)
            .withColumn(
                "_size",
                F.greatest(slice_size, target_size, F.lit(MIN_SIGHTINGS_PER_SLICE)),
            )
            .filter(
                F.floor(running_count / slice_size)
                > F.floor((running_count - F.col("count")) / slice_size)
            )
            .groupBy(*block_keys)
            .agg(
                F.sort_array(F.collect_list("_position")).alias("_cuts"),
                F.bool_or(F.col("count") >= slice_size).alias("_is_flood"),
            )
        )
        self._most_cuts, self._has_flood = 0, False
        if not self._cuts.isEmpty():
            self._most_cuts, self._has_flood = self._cuts.agg(
                F.max(F.size("_cuts")), F.bool_or("_is_flood")
            ).first()

    def has_flood(self) -> bool:
        """Return whether a single position fills an entire slice, as a heavily duplicated row would."""
        return self._has_flood

    def members(self) -> DataFrame:
        """Return the rows that belong to a skewed block."""
        return lookup(self._rows, self._cuts.select(self._block), self._block, "semi")

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add a ``slice`` number that increases with position, up to ``2 * MAX_CUTS``. It is 0 in unskewed blocks.

        Odd-numbered slices contain only the rows whose position equals a split point.
        """
        if not self._most_cuts:
            return df.withColumn("slice", F.lit(0))
        ranked = lookup(df, self._cuts, self._block, "left").withColumn(
            "_below", F.lit(0)
        )
        rank = F.col("_below")
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_after_split = F.get("_cuts", rank + (1 << bit) - 1) < self._position
            ranked = ranked.withColumn(
                "_below", F.when(is_after_split, rank + (1 << bit)).otherwise(rank)
            )
        is_at_split = F.when(F.get("_cuts", rank) == self._position, 1).otherwise(0)
        return ranked.select(*df.columns, (2 * rank + is_at_split).alias("slice"))

    def with_carry(
        self,
        sliced: DataFrame,
        source: DataFrame,
        agg_expr: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add ``carry``, the combined aggregates of the other slices in a row's block; null in unskewed blocks.

        ``agg_expr`` aggregates each slice of ``source``, which is derived from ``members``. ``combine``
        receives two arrays: the aggregates of the preceding slices and of the following slices.
        """
        slice_window = Window.partitionBy(*self._block).orderBy("slice")
        preceding = F.collect_list("_summary").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        following = F.collect_list("_summary").over(
            slice_window.rowsBetween(1, Window.unboundedFollowing)
        )
        summaries = (
            self.with_slice(source)
            .groupBy(*self._block, "slice")
            .agg(agg_expr.alias("_summary"))
        )
        carries = summaries.withColumns(
            {"_earlier": preceding, "_later": following}
        ).select(
            *self._block,
            "slice",
            combine(F.col("_earlier"), F.col("_later")).alias("carry"),
        )
        if not self._most_cuts:
            return sliced.withColumn(
                "carry", F.lit(None).cast(carries.schema["carry"].dataType)
            )
        return lookup(
            sliced, materialize_unless_small(carries), [*self._block, "slice"], "left"
        )


def with_sortable_blocks(
    df: DataFrame,
    key: str,
    time_col: str,
    block_seconds: int = 5 * MINUTE,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``block`` number that increases with time and ``then_by`` and bounds each key's rows per block.

    Intended for operators that handle duplicate rows themselves. ``distinct`` would double their
    shuffle volume, so rows are deduplicated here only when the sample suggests heavy duplication.
    """
    bucketed = df.withColumn("block", period_number(time_col, block_seconds))
    skewed_blocks = SkewedBlocks(bucketed, [key, "block"], F.struct(time_col, *then_by))
    sliced = skewed_blocks.with_slice(
        bucketed.distinct() if skewed_blocks.has_flood() else bucketed
    )
    return sliced.withColumn(
        "block", F.col("block") * (2 * MAX_CUTS + 1) + F.col("slice")
    ).drop("slice")


def with_overlapping_blocks(
    df: DataFrame,
    time_col: str,
    block_seconds: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Add ``block`` and ``is_own``, replicating rows near a block boundary into the adjacent block.

    For each row where ``is_own`` is true, a window partitioned by a key and ``block`` then includes all
    of that key's rows from ``look_back`` seconds before it to ``look_ahead`` seconds after it.
    """
    first_block = period_number(add_seconds(time_col, -look_ahead), block_seconds)
    last_block = period_number(add_seconds(time_col, look_back), block_seconds)
    replicated = df.withColumn("block", F.explode(F.sequence(first_block, last_block)))
    return replicated.withColumn(
        "is_own", F.col("block") == period_number(time_col, block_seconds)
    )
