"""Comparison helper shared by the dimension merge queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column) -> Column:
    """A change in the refresh's default sense: both sides non-NULL and unequal.
    NULL on either side is never a change."""
    return F.coalesce(left != right, F.lit(False))
