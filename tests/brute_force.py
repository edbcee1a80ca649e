"""Pure Python reference implementations shared by several tests."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Hashable, Iterable


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict[Hashable, list]:
    """Group key-value pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def clip(
    values: list[float], sigmas: float, max_passes: int
) -> tuple[list[float], int]:
    """Apply iterative sigma clipping. Return the remaining values and the number of passes that removed outliers."""
    for passes in range(max_passes):
        mean, max_deviation = statistics.mean(values), sigmas * statistics.pstdev(
            values
        )
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        if len(inliers) == len(values):
            return values, passes
        values = inliers
    return values, max_passes
