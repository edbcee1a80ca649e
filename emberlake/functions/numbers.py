"""Numeric column helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Relies on Spark ordering NaN above every number."""
    return F.abs(value) < math.inf


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to the given range. Null becomes ``min_value``."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))
