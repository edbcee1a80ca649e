"""Hypergeometric sampling as column expressions, in constant time regardless of population size.

Uses the ratio-of-uniforms method of Stadlober (1989), deriving all random values by hashing a seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The acceptance rate is at least 20%, so the probability that every attempt fails is below 1e-12.
_MAX_ATTEMPTS = 128

# Error of Stirling's log-gamma approximation for 1 to 16, where the series expansion is not accurate enough.
_STIRLING_ERRORS = [
    math.lgamma(x) - (x - 0.5) * math.log(x) + x - math.log(2 * math.pi) / 2
    for x in range(1, 17)
]


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items among ``draws`` items drawn without replacement."""

    def sample(good: Column, bad: Column, draws: Column) -> Column:
        total = good + bad
        low = F.greatest(draws - bad, F.lit(0))
        high = F.least(good, draws)
        mode = F.greatest(
            low, F.least(high, F.floor((draws + 1) * ((good + 1) / (total + 2))))
        )
        mean = draws * (good / total)
        variance = mean * (bad / total) * ((total - draws) / (total - 1))
        width = 2 * F.sqrt((variance + 0.5) * (2 / math.e)) + (
            3 - 2 * math.sqrt(3 / math.e)
        )
        # Contingency table at the mode: good drawn, good remaining, bad drawn, bad remaining.
        cells = F.array(mode, good - mode, draws - mode, bad - draws + mode)
        return F.when(low == high, low).otherwise(
            _let(_rejection_sample, cells, mean + 0.5 - mode, width, seed)
        )

    return _let(sample, good, bad, draws)


def multivariate_hypergeometric(
    cum_counts: Column, bits: int, draws: Column, seed: Column
) -> Column:
    """Sample from ``2 ** bits`` categories by bisection. Input and output are cumulative counts starting at 0."""

    def split_ranges(cum_draws: Column, width: Column) -> Column:
        def insert_midpoint(start: Column, i: Column) -> Column:
            low, middle, high = (
                cum_counts[(2 * i + step) * width] for step in range(3)
            )
            split_seed = F.xxhash64(seed, width, i)
            left_draws = hypergeometric(
                middle - low, high - middle, cum_draws[i + 1] - start, split_seed
            )
            return F.when(
                i + 1 < F.size(cum_draws), F.array(start, start + left_draws)
            ).otherwise(F.array(start))

        return F.flatten(F.transform(cum_draws, insert_midpoint))

    widths = F.lit([1 << bit for bit in reversed(range(bits))]).cast("array<int>")
    return F.aggregate(widths, F.array(F.lit(0).cast("long"), draws), split_ranges)


def _rejection_sample(
    cells: Column, centre: Column, width: Column, seed: Column
) -> Column:
    """Return the mode plus the first accepted offset, or the mode itself if every proposal is rejected."""

    def try_sample(accepted: Column, attempt: Column) -> Column:
        u, v = (
            _hash_to_uniform(F.xxhash64(seed, attempt, F.lit(axis)))
            for axis in range(2)
        )

        def accept_or_null(step: Column) -> Column:
            deltas = F.array(step, -step, -step, step)
            log_ratio = F.aggregate(
                F.zip_with(cells, deltas, _log_factorial_ratio),
                F.lit(0.0),
                lambda acc, x: acc - x,
            )
            return F.when(2 * F.log(u) <= log_ratio, step.cast("long"))

        return F.coalesce(
            accepted, _let(accept_or_null, F.rint(centre - 0.5 + width * (v - 0.5) / u))
        )

    offset = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)), F.lit(None).cast("long"), try_sample
    )
    return cells[0] + F.coalesce(offset, F.lit(0))


def _log_factorial_ratio(count: Column, step: Column) -> Column:
    """Compute ``ln((count + step)! / count!)`` without catastrophic cancellation; null if ``count + step < 0``."""
    old, new = count + 1.0, count + 1.0 + step
    return (
        (new - 0.5) * F.log1p(step / old)
        + step * (F.log(old) - 1)
        + _stirling_error(new)
        - _stirling_error(old)
    )


def _stirling_error(x: Column) -> Column:
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    return F.when(x > len(_STIRLING_ERRORS), series).when(
        x >= 1, F.lit(_STIRLING_ERRORS)[(x - 1).cast("int")]
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)


def _let(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value once regardless of how often it is referenced."""
    bindings = F.array(
        F.struct(*(value.alias(f"value_{i}") for i, value in enumerate(values)))
    )
    return F.transform(
        bindings, lambda args: func(*(args[f"value_{i}"] for i in range(len(values))))
    )[0]
