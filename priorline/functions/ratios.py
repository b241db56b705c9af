"""Smoothed ratios: ``x / (y + epsilon)``, where epsilon is added, not a guard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to every ratio denominator of the ratio features.
EPSILON = 1e-6


def smoothed_ratio(numerator, denominator, epsilon: float = EPSILON) -> Column:
    """``numerator / (denominator + epsilon)`` in double precision.

    NULL when an input is NULL or when the smoothed denominator is exactly 0
    (a denominator of ``-epsilon``), instead of an error or infinity.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double") + F.lit(epsilon))


def smoothed_ratio_sql(numerator: str, denominator: str, epsilon: float = EPSILON) -> str:
    """SQL text of :func:`smoothed_ratio` for two SQL expressions."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE) + {epsilon!r}D)"
