"""Distinct domains from stored daily sketches, against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adgrain.plans.performance import days_between
from adgrain.plans.reach import distinct_domains, store_domain_sketches
from adgrain.sources.tables import Tables

from .conftest import tables_dir

FIRST, MIDDLE, LAST = (dt.date(2025, 4, day) for day in (1, 5, 9))
CHANNEL = "IABDistributionChannel"


def test_any_range_of_days_is_near_the_exact_count(spark, scratch):
    fact = Tables(spark, tables_dir("sf0.01")).bid_daily
    store_domain_sketches(fact, scratch, days_between(FIRST, LAST))
    for first, last in ((FIRST, LAST), (MIDDLE, MIDDLE), (MIDDLE, LAST)):
        rows = fact.where(F.col("ReportDay").between(first, last))
        exact = dict(rows.groupBy(CHANNEL).agg(F.countDistinct("RewrittenPageURLDomain")).collect())
        found = dict(distinct_domains(spark, scratch, first, last, (CHANNEL,)).collect())
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n + 1 for k, n in exact.items())


def test_a_day_stored_again_replaces_only_itself(spark, scratch):
    def seen(*rows):
        schema = f"ReportDay date, RewrittenPageURLDomain string, {CHANNEL} string, UserGeoCountry string"
        return spark.createDataFrame(rows, schema)

    both = seen((FIRST, "a", "web", None), (FIRST, "b", "web", "DE"), (LAST, "b", None, "DE"), (None, "c", "web", "DE"), (LAST, None, "web", "DE"))
    store_domain_sketches(both, scratch, [FIRST, LAST])
    assert distinct_domains(spark, scratch, FIRST, LAST).first()[0] == 2
    store_domain_sketches(seen((LAST, "d", "web", "DE"), (LAST, "e", "web", "DE"), (FIRST, "f", "web", "DE")), scratch, [LAST])
    assert distinct_domains(spark, scratch, FIRST, FIRST).first()[0] == 2
    assert distinct_domains(spark, scratch, LAST, LAST).first()[0] == 2
    assert distinct_domains(spark, scratch, FIRST, LAST).first()[0] == 4
    assert distinct_domains(spark, scratch, MIDDLE, MIDDLE).first()[0] == 0
