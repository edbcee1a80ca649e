"""Minimum covariance determinant (MCD) estimation for many cohorts in parallel, without subsampling.

Implements the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), initialized from the
medians. Each step keeps the points nearest to the current estimate. Instead of sorting a cohort, tasks
aggregate moments into narrow distance bins (shells), reducing a cohort of any size to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.tasks import Columns, flat, map_groups
from emberlake.operators.joins import lookup
from emberlake.storage.scratch import materialize_narrow

MAX_STEPS = 20

# Convergence threshold: stop when no cohort's log determinant changes by more than this.
TOLERANCE = 0.02

# Bin k holds the squared distances d with k <= _DISTANCE_BINS * ln(1 + d) < k + 1.
_DISTANCE_BINS = 32

# Fraction of a normal distribution retained by the reweighting step.
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


def fit_robust_models(
    points: DataFrame, min_scales: Sequence[float], support: float = 0.6
) -> DataFrame:
    """Fit a ``centre`` and ``whitener`` per ``cohort`` to the most concentrated ``support`` fraction of its points.

    Points are read from the ``point`` array column. The square of each dimension's minimum scale is added
    to its variance. This keeps the covariance non-singular when most points are identical, and sets the
    scale below which differences are negligible.
    """
    solve = partial(_solve, ridge=np.diag(np.square(min_scales)))
    # Clustered outliers inflate the initial scale estimates, so start with a support small enough to exclude them.
    initial_models = materialize_narrow(_fit_median_models(points, min_scales))
    models = _refit(
        points, initial_models, len(min_scales), partial(solve, support=support / 2)
    )
    for _ in range(MAX_STEPS):
        models = _refit(
            points, models, len(min_scales), partial(solve, support=support)
        )
        if models.filter(F.col("change") > TOLERANCE).isEmpty():
            break
    return _refit(points, models, len(min_scales), solve).select(
        "cohort", "centre", "whitener"
    )


def squared_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``point`` from its joined model."""
    whitened = (
        " + ".join(
            f"whitener[{row * num_dims + col}] * (point[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(num_dims)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_squared_cdf(value: float, degrees: int) -> float:
    """Evaluate the chi-squared CDF at ``value`` using the incomplete gamma series."""
    half, shape = value / 2, degrees / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(int(value) + 99)
    )
    return math.fsum(map(math.exp, log_terms))


@cache
def chi_squared_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def _fit_median_models(points: DataFrame, min_scales: Sequence[float]) -> DataFrame:
    """Estimate each dimension's median and IQR-based scale. Values are rounded first to limit cardinality."""
    num_dims = len(min_scales)
    centre = []
    whitener = []
    for axis, min_scale in enumerate(min_scales):
        resolution = min_scale / 8
        quartiles = F.percentile(
            F.rint(F.col("point")[axis] / resolution) * resolution, [0.25, 0.5, 0.75]
        )
        scale = F.hypot(
            (quartiles[2] - quartiles[0]) / _NORMAL_INTERQUARTILE_RANGE,
            F.lit(min_scale),
        )
        centre.append(quartiles[1])
        whitener += [
            1 / scale if col == axis else F.lit(0.0) for col in range(num_dims)
        ]
    return points.groupBy("cohort").agg(
        F.array(*centre).alias("centre"),
        F.array(*whitener).alias("whitener"),
        F.lit(math.inf).alias("log_volume"),
    )


def _refit(
    points: DataFrame, models: DataFrame, num_dims: int, solve: partial
) -> DataFrame:
    """Refit in one pass. ``moments`` is the lower triangle of the summed outer products of ``[1, point]``."""
    terms = ["1D", *(f"point[{axis}]" for axis in range(num_dims))]
    moments = ", ".join(
        f"sum({terms[row]} * {terms[col]})"
        for row, col in zip(*np.tril_indices(num_dims + 1))
    )
    shells = (
        lookup(points, models, "cohort")
        .groupBy(
            "cohort",
            "log_volume",
            F.floor(_DISTANCE_BINS * F.log1p(squared_distance(num_dims))).alias(
                "shell"
            ),
        )
        .agg(F.expr(f"array({moments})").alias("moments"))
    )
    schema = "cohort string, centre array<double>, whitener array<double>, log_volume double, change double"
    return materialize_narrow(map_groups(shells, ["cohort"], solve, schema))


def _solve(
    shells: pa.Table, ridge: np.ndarray, support: float | None = None
) -> Columns:
    """Fit a model to the nearest ``support`` fraction of a cohort, or to all its inliers if ``support`` is unset."""
    shells = shells.sort_by("shell")
    num_dims = len(ridge)
    moments = flat(shells["moments"]).reshape(shells.num_rows, -1)
    counts = moments[:, 0]
    fraction = support or _REWEIGHTING_QUANTILE
    cutoff = chi_squared_quantile(fraction, num_dims)
    if support:
        weights = np.clip(
            (support * counts.sum() - np.cumsum(counts) + counts) / counts, 0, 1
        )
    else:
        bin_ids = shells["shell"].to_numpy()
        weights = bin_ids <= max(_DISTANCE_BINS * math.log1p(cutoff), bin_ids[0])

    lower = np.zeros((num_dims + 1, num_dims + 1))
    lower[np.tril_indices(num_dims + 1)] = weights @ moments / (weights @ counts)
    centre = lower[1:, 0]
    scatter = (lower + np.tril(lower, -1).T)[1:, 1:] - np.outer(centre, centre)
    # Apply the consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
    cholesky_factor = np.linalg.cholesky(
        scatter * fraction / chi_squared_cdf(cutoff, num_dims + 2) + ridge
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return {
        "cohort": shells["cohort"][:1],
        "centre": [centre],
        "whitener": [np.linalg.inv(cholesky_factor).ravel()],
        "log_volume": [log_det],
        "change": [abs(shells["log_volume"][0].as_py() - log_det)],
    }
