"""Running aggregates, rolling statistics and as-of joins that avoid sorting a key's full history in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberlake.functions.times import micros_into_period, seconds_between
from emberlake.operators.blocks import SkewedBlocks, with_overlapping_blocks
from emberlake.operators.joins import lookup


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums and maxima over all preceding rows per key (0 and null, respectively, for the first row).

    ``sums`` and ``maxima`` map output names to input columns. ``order`` must be unique within each
    key, and ``block`` must be non-decreasing in that order, e.g. the date of a timestamp. Each block
    is scanned separately and then combined with the aggregates of the preceding blocks.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, source) for name, source in sums.items()}
    measures |= {name: (F.max, source) for name, source in maxima.items()}
    blocked_df = df.withColumn("_block", block)

    block_totals = blocked_df.groupBy(*keys, "_block").agg(
        *(agg_fn(source).alias(name) for name, (agg_fn, source) in measures.items())
    )
    preceding_blocks = _preceding(Window.partitionBy(*keys).orderBy("_block"))
    preceding_totals = block_totals.select(
        *keys,
        "_block",
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_{name}")
            for name, (agg_fn, _) in measures.items()
        ),
    )

    preceding_rows = _preceding(Window.partitionBy(*keys, "_block").orderBy(*order))
    return (
        blocked_df.join(preceding_totals, [*keys, "_block"])
        .withColumns(
            {
                name: agg_fn(source).over(preceding_rows)
                for name, (agg_fn, source) in measures.items()
            }
        )
        .withColumns(
            {name: F.zeroifnull(name) + F.zeroifnull(f"_{name}") for name in sums}
        )
        .withColumns({name: F.greatest(name, f"_{name}") for name in maxima})
        .drop("_block", *(f"_{name}" for name in measures))
    )


def with_trailing_moments(
    df: DataFrame, key: str, time_col: str, value_col: str, seconds: int
) -> DataFrame:
    """Deduplicate rows and add ``trailing_count``, ``trailing_mean`` and ``trailing_stddev`` (sample).

    Statistics are computed per key over ``[t - seconds, t)``, where ``t`` is the row's timestamp.
    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. With blocks
    as wide as the frame, each frame is the tail of the previous block plus the head of the current
    one. Both are expanding windows, so the cost is linear. Values are never subtracted, so an
    outlier causes no rounding error after it leaves the frame.
    """

    def assign_blocks(source: DataFrame) -> DataFrame:
        expanded = with_overlapping_blocks(source, time_col, seconds, look_back=seconds)
        # Sort a row from the previous block just after the rows whose frames start at its timestamp.
        return expanded.withColumn(
            "_at",
            2 * micros_into_period(time_col, seconds) + (~F.col("is_own")).cast("int"),
        )

    current = F.when(F.col("is_own"), F.col(value_col))
    previous = F.when(~F.col("is_own"), F.col(value_col))
    skewed_blocks = SkewedBlocks(assign_blocks(df), [key, "block"], F.col("_at"))
    # Rows at the same position are outside each other's frames, so a single-position slice is safe to salt.
    salt = F.when(F.col("slice") % 2 == 1, F.hash(value_col))
    slice_window = Window.partitionBy(key, "block", "slice", "_lane")
    head_window = slice_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = slice_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_moments = (
        skewed_blocks.with_slice(assign_blocks(df.distinct()))
        .withColumn("_lane", salt)
        .withColumn("_tail", _moments(previous, tail_window))
        .filter("is_own")
        .withColumn("_head", _moments(F.col(value_col), head_window))
    )
    partial_moments = skewed_blocks.with_carry(
        slice_moments,
        skewed_blocks.members().distinct(),
        F.struct(_moments(current).alias("head"), _moments(previous).alias("tail")),
        lambda earlier, later: F.aggregate(
            F.concat(earlier["head"], later["tail"]), _empty_moments(), _merge_moments
        ),
    )

    frames = partial_moments.withColumn(
        "_frame", _merge_moments(F.col("_tail"), F.col("_head"))
    )
    frames = frames.withColumn(
        "_frame", _merge_moments(F.col("_frame"), F.coalesce("carry", _empty_moments()))
    )
    count = F.col("_frame.size")
    return frames.select(
        *df.columns,
        count.alias("trailing_count"),
        F.when(count > 0, F.col("_frame.mean")).alias("trailing_mean"),
        F.when(count > 1, F.sqrt(F.col("_frame.squares") / (count - 1))).alias(
            "trailing_stddev"
        ),
    )


def with_latest_state(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Fill each null ``state_col`` with the latest state for its keys, using an as-of self-join.

    Returns only the rows whose state was null, with ``state_col`` filled in and ``state_ts`` added.
    A state is valid from its timestamp until ``tolerance_seconds`` later, both inclusive. Ties
    resolve to the greatest state.

    Rows are aggregated to one per key and timestamp, then matched using a running maximum per time
    block. This avoids generating candidate pairs and collapses a burst at one timestamp to one row.
    """

    def assign_blocks(source: DataFrame) -> DataFrame:
        return with_overlapping_blocks(
            source, time_col, 4 * tolerance_seconds + 1, look_back=tolerance_seconds
        )

    needs_state = F.col(state_col).isNull()
    latest_agg = F.max(F.when(~needs_state, F.struct(time_col, state_col)))
    states = df.groupBy(*keys, time_col).agg(
        F.max(state_col).alias(state_col), F.bool_or(needs_state).alias("_is_asked")
    )
    skewed_blocks = SkewedBlocks(
        assign_blocks(df), [*keys, "block"], F.unix_micros(time_col)
    )
    running_window = Window.partitionBy(*keys, "block", "slice").orderBy(time_col)
    probes = skewed_blocks.with_slice(assign_blocks(states)).withColumn(
        "_latest", latest_agg.over(running_window)
    )
    probes = probes.filter(F.col("is_own") & F.col("_is_asked"))
    matched = skewed_blocks.with_carry(
        probes,
        skewed_blocks.members(),
        latest_agg,
        lambda earlier, _: F.array_max(earlier),
    )

    latest = F.col("_latest")
    is_within_tolerance = (
        seconds_between(latest[time_col], time_col) <= tolerance_seconds
    )
    resolved = matched.withColumn("_latest", F.greatest(latest, "carry")).filter(
        is_within_tolerance
    )
    resolved = resolved.select(
        *keys,
        time_col,
        latest[state_col].alias(state_col),
        latest[time_col].alias("state_ts"),
    )
    filled = lookup(
        df.filter(needs_state).drop(state_col), resolved, [*keys, time_col], "left"
    )
    return filled.select(*df.columns, "state_ts")


def _moments(value: Column, frame: WindowSpec | None = None) -> Column:
    """Compute the count, mean and sum of squared deviations over ``frame``, or over the group if omitted."""
    count, mean, variance = (
        fn(value).over(frame) if frame else fn(value)
        for fn in (F.count, F.avg, F.var_pop)
    )
    return _as_moments(count, F.zeroifnull(mean), F.zeroifnull(variance) * count)


def _merge_moments(first: Column, second: Column) -> Column:
    count = first["size"] + second["size"]
    delta = second["mean"] - first["mean"]
    second_weight = second["size"] / F.greatest(count, F.lit(1))
    squared_deviations = (
        first["squares"]
        + second["squares"]
        + first["size"] * second_weight * delta * delta
    )
    return _as_moments(count, first["mean"] + delta * second_weight, squared_deviations)


def _empty_moments() -> Column:
    return _as_moments(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0))


def _as_moments(count: Column, mean: Column, squared_deviations: Column) -> Column:
    return F.struct(
        count.alias("size"), mean.alias("mean"), squared_deviations.alias("squares")
    )


def _preceding(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)
