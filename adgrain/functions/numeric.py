"""Numeric helpers for the derived metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in double; NULL if either side is NULL or the
    denominator is zero.

    For integer and decimal inputs the quotient stays finite: a decimal is
    below 1e38 in magnitude and a non-zero denominator is at least 1e-38, far
    inside the double range.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(f"try_divide(CAST(`{numerator}` AS DOUBLE), CAST(`{denominator}` AS DOUBLE))")
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """ratio(...) * 100, scaled after dividing."""
    return ratio(numerator, denominator) * F.lit(100)
