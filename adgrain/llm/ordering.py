"""Global order of a table, kept by many tasks."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.sources.shared import staged


def in_order(rows: DataFrame, order: list, place: str = "place") -> DataFrame:
    """``rows`` written in ``order``, and a column that grows along it.

    Each task sorts one range, so no task holds the whole table. The number's
    upper bits are the range, the lower 33 bits count rows within it.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(ranges.withColumn(place, F.monotonically_increasing_id()), "ordered")


def numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with their place in ``order``, counted from 1 without gaps, as column ``name``."""
    ordered = in_order(rows, order, "_place").withColumn("_range", F.shiftright("_place", 33))
    counts = sorted(ordered.groupBy("_range").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = [(part, start) for (part, _), start in zip(counts, before, strict=False)]
    offsets = rows.sparkSession.createDataFrame(offsets, "_range long, _before long")
    within = F.col("_place").bitwiseAND(2**33 - 1)
    counted = ordered.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + within + 1)
    return counted.drop("_range", "_before", "_place")
