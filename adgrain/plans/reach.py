"""Distinct domains for any range of days, from small daily sketches instead of the facts.

Distinct counts can't be added up: a domain seen on two days counts once. A
sketch of the domains seen is stored once for each day and group, a few
kilobytes each, and the sketches of any days can be merged into one estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C

#: Columns that sketches are kept apart for.
GROUPS = ("IABDistributionChannel", "UserGeoCountry")
#: Log2 of a sketch's registers. 12 gives a standard error of about 1.6%.
LOG_REGISTERS = 12


def daily_domain_sketches(fact: DataFrame) -> DataFrame:
    """(ReportDay, channel, country, domains): a sketch of the distinct domains of each day and group.

    Rows without a day or a domain are left out; NULL is a group of its own.
    Tasks sketch their rows before the shuffle, so a group costs one sketch per
    task however many rows it has.
    """
    seen = fact.where(F.col(C.DAY).isNotNull() & F.col(C.FACT_DOMAIN).isNotNull())
    return seen.groupBy(C.DAY, *GROUPS).agg(F.hll_sketch_agg(C.FACT_DOMAIN, LOG_REGISTERS).alias("domains"))


def store_domain_sketches(fact: DataFrame, path: str, days: list[dt.date]) -> None:
    """Write the sketches of ``days``, in place of those stored for the same days.

    The day filter reaches the scan, so a daily run reads one day of the fact.
    Days without rows keep what was stored.
    """
    sketches = daily_domain_sketches(fact.where(F.col(C.DAY).isin(days))).repartition(C.DAY)
    sketches.write.partitionBy(C.DAY).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def distinct_domains(spark: SparkSession, path: str, first: dt.date, last: dt.date, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., distinct_domains): an estimate for the report days in [first, last] from stored sketches.

    ``by`` holds any of ``GROUPS``. Only the folders of those days are read.
    """
    stored = spark.read.parquet(path).where(F.col(C.DAY).between(F.lit(first), F.lit(last)))
    merged = stored.groupBy(*by).agg(F.hll_union_agg("domains").alias("domains"))
    return merged.select(*by, F.hll_sketch_estimate("domains").alias("distinct_domains"))
