"""Exact ranks and quantiles for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.joins import fits_broadcast, materialize_unless_small
from emberlake.operators.rolling import with_preceding_aggregates
from emberlake.storage.scratch import materialize


def with_rank(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number. ``order`` must have no ties."""
    counted = with_prefix_sums(
        df.withColumn("_one", F.lit(1)), [], order, {output_col: "_one"}
    )
    return counted.select((F.col(output_col) + 1).alias(output_col), *df.columns)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums per key, excluding the current row. ``order`` must have no ties."""
    sliced = _with_range_slices(df, [*keys, *order])
    return with_preceding_aggregates(
        sliced, keys, order, F.col("_slice"), sums=sums
    ).drop("_slice")


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles per key, interpolating like ``percentile``.

    ``percentile`` buffers all distinct values of a group in one task's memory, so it is used only
    when the cardinality is known to be low. The key and value columns must not contain nulls.
    """
    counts = materialize_unless_small(
        df.groupBy(key, value_col).agg(F.count("*").alias("_size"))
    )
    if not fits_broadcast(counts):
        return _quantiles_from_slices(counts, key, value_col, quantiles)
    percentiles = F.percentile(value_col, list(quantiles.values()), F.col("_size"))
    return counts.groupBy(key).agg(
        F.sum("_size").alias("value_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _quantiles_from_slices(
    counts: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from range-partitioned value counts, sorting only slices that contain a target rank."""
    sliced = _with_range_slices(counts, [key, value_col])
    positions = {
        name: (F.col("value_count") - 1) * quantile
        for name, quantile in quantiles.items()
    }
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    def contains_rank(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_size"))

    key_window = Window.partitionBy(key)
    target_slices = (
        sliced.groupBy(key, "_slice")
        .agg(F.sum("_size").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(key_window.orderBy("_slice")) - F.col("_size"),
        )
        .withColumn("value_count", F.sum("_size").over(key_window))
        .filter(F.exists(F.array(*target_ranks), contains_rank))
        .drop("_size")
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(value_col)
    ranked = sliced.join(target_slices, [key, "_slice"]).withColumn(
        "_before", F.col("_before") + F.sum("_size").over(slice_window) - F.col("_size")
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(position)), F.col(value_col)))
        upper = F.max(F.when(contains_rank(F.ceil(position)), F.col(value_col)))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(key, "value_count").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``_slice``, a range partition ID that increases with ``order`` and splits any distribution evenly.

    Range boundaries are sampled, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
