"""Statistical fits, computed from partial aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import DAY, HOUR, period_start, seconds_between
from emberlake.operators.joins import lookup
from emberlake.storage.scratch import materialize

# Tolerance for floating-point error in the standard deviation of a constant column.
_NEGLIGIBLE_DEVIATION = 1e-9


def standard_scores(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Compute each column's mean and standard deviation, and return its z-score expression.

    The score is 0 for a column that is constant apart from floating-point error.
    """
    stats = df.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in columns)
    ).first()
    return [
        (
            (F.col(column) - mean) / stddev
            if stddev and stddev > _NEGLIGIBLE_DEVIATION
            else F.lit(0.0)
        )
        for column, (mean, stddev) in zip(columns, stats, strict=True)
    ]


def fit_trend(df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Fit a least-squares line of ``value_col`` against ``time_col`` for each key.

    Returns ``value_count``, ``span_seconds``, ``slope_per_day``, ``fitted_last`` (the fitted value at the
    key's latest timestamp) and ``rmse``; the last three are null for a key with one distinct timestamp.

    Squaring epoch times loses the precision needed for the residual. Moments are therefore computed
    per hour, relative to the start of that hour, and then pooled around the key's means.
    """
    hourly = df.withColumn("hour", period_start(time_col, HOUR))
    hourly = hourly.withColumns(
        {"x": seconds_between("hour", time_col), "y": F.col(value_col)}
    )
    hourly = hourly.groupBy(key, "hour").agg(
        F.count("*").alias("n"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        F.covar_pop("x", "y").alias("covar"),
    )
    key_window = Window.partitionBy(key)
    n, x, y, var_x, var_y, covar, slope = map(
        F.col, ("n", "x", "y", "var_x", "var_y", "covar", "slope")
    )
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")

    def weighted_mean(measure: Column) -> Column:
        return F.sum(n * measure).over(key_window) / F.sum(n).over(key_window)

    fitted = (
        hourly.withColumn(
            "x", x - seconds_between("hour", F.max("last_ts").over(key_window))
        )
        .withColumns({"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)})
        .withColumn(
            "slope",
            F.try_divide(
                weighted_mean(covar + dx * dy), weighted_mean(var_x + dx * dx)
            ),
        )
    )
    hourly_residual_var = F.greatest(
        var_y - 2 * slope * covar + slope * slope * var_x, F.lit(0.0)
    )
    return fitted.groupBy(key).agg(
        F.sum(n).alias("value_count"),
        seconds_between(F.min("first_ts"), F.max("last_ts")).alias("span_seconds"),
        F.first(slope * DAY).alias("slope_per_day"),
        F.first(F.col("mean_y") - slope * F.col("mean_x")).alias("fitted_last"),
        F.sqrt(
            F.sum(n * (hourly_residual_var + (dy - slope * dx) ** 2)) / F.sum(n)
        ).alias("rmse"),
    )


def fit_step(
    df: DataFrame, key: str, time_col: str, value_col: str, period_seconds: int = HOUR
) -> DataFrame:
    """Find each key's change point: the period start at which a single mean shift best explains ``value_col``.

    Returns ``step_ts``, ``mean_before``, ``mean_after`` and ``explained_share``, the fraction of
    variance explained by the step. Keys that are constant or appear in only one period are omitted.
    Only per-period aggregates are sorted, and running totals evaluate every candidate in one pass.
    """
    period_stats = df.groupBy(
        key, period_start(time_col, period_seconds).alias("step_ts")
    ).agg(
        F.count("*").alias("n"),
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("variance"),
    )
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("step_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n, key_mean, n_before, n_after, cusum, total_ss = map(
        F.col, ("n", "level", "before", "after", "excess", "squares")
    )
    offset = F.col("mean") - key_mean
    totals = {
        "before": F.sum(n).over(preceding_window),
        "after": F.sum(n).over(key_window) - F.sum(n).over(preceding_window),
        "excess": F.sum(n * offset).over(preceding_window),
        "squares": F.sum(n * (F.col("variance") + offset * offset)).over(key_window),
    }
    step = F.struct(
        "step_ts",
        (key_mean + cusum / n_before).alias("mean_before"),
        (key_mean - cusum / n_after).alias("mean_after"),
        (cusum * cusum * (1 / n_before + 1 / n_after) / total_ss).alias(
            "explained_share"
        ),
    )
    return (
        period_stats.withColumn(
            "level",
            F.sum(n * F.col("mean")).over(key_window) / F.sum(n).over(key_window),
        )
        .withColumns(totals)
        .filter(total_ss > _NEGLIGIBLE_DEVIATION**2 * (n_before + n_after))
        .groupBy(key)
        .agg(F.max_by(step, F.struct(step["explained_share"], "step_ts")).alias("best"))
        .select(key, "best.*")
    )


def clipped_moments(
    df: DataFrame, key: str, value_col: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Compute each key's ``mean`` and population ``stddev`` with iterative sigma clipping.

    Each pass permanently removes values more than ``sigmas`` standard deviations from the mean of the
    remaining values. The result also has ``value_count``, ``kept_count`` and ``passes``, the number of
    passes that removed a value. The input is read once: passes operate on counts of distinct values,
    and only for keys that have not converged.
    """
    counts = materialize(
        df.groupBy(key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    bounds = counts.groupBy(key).agg(
        F.sum("weight").alias("value_count"),
        F.percentile_approx("value", 0.5).alias("pivot"),
        F.lit(0).alias("passes"),
        F.lit(-math.inf).alias("lowest"),
        F.lit(math.inf).alias("highest"),
    )
    # The tolerance prevents floating-point error from clipping a value exactly on the boundary.
    threshold = F.col("stddev") * (sigmas * (1 + 1e-12))
    lower = F.col("mean") - threshold
    upper = F.col("mean") + threshold
    needs_clipping = ((F.col("lowest") < lower) | (F.col("highest") > upper)) & (
        F.col("passes") < max_passes
    )
    next_bounds = {
        "lowest": F.greatest("lowest", lower),
        "highest": F.least("highest", upper),
        "passes": F.col("passes") + 1,
    }

    results: list[DataFrame] = []
    while not (results and bounds.isEmpty()):
        moments = materialize(_moments_within(counts, bounds, key))
        results.append(moments.filter(~needs_clipping))
        bounds = moments.filter(needs_clipping).withColumns(next_bounds)
    return reduce(DataFrame.union, results).select(
        key, "value_count", "kept_count", "passes", "mean", "stddev"
    )


def _moments_within(counts: DataFrame, bounds: DataFrame, key: str) -> DataFrame:
    """Compute weighted moments of the values within each key's bounds, using offsets from a central pivot."""
    in_bounds = lookup(counts, bounds, key).filter(
        F.col("value").between(F.col("lowest"), F.col("highest"))
    )
    weight = F.col("weight")
    offset = F.col("value") - F.col("pivot")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    has_variance = F.min("value") < F.max("value")
    return in_bounds.groupBy(key, "value_count", "pivot", "passes").agg(
        F.sum(weight).alias("kept_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.when(has_variance, F.col("pivot") + mean_offset)
        .otherwise(F.min("value"))
        .alias("mean"),
        F.when(has_variance, F.sqrt(F.abs(variance))).otherwise(0.0).alias("stddev"),
    )
