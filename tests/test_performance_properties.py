"""Properties of the performance fact on the regular tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from adgrain import columns as C
from adgrain.plans import performance as P
from adgrain.sources.tables import Tables

from .conftest import tables_dir
from .frames import T1

FIRST, LAST = dt.date(2025, 3, 31), dt.date(2025, 4, 13)


def test_semi_filter_changes_sums_not_ratios(spark):
    tables = Tables(spark, tables_dir("sf0.01"))
    inner = P.performance_rows(tables, FIRST, LAST, T1)
    semi = P.performance_rows(tables, FIRST, LAST, T1, P.SEMI_FILTER)
    keep = [*C.PERFORMANCE_KEYS, *C.RATIO_COLUMNS]
    assert Counter(inner.select(*keep).collect()) == Counter(semi.select(*keep).collect())
    factor = {
        r.domain_name: r.n
        for r in P.distinct_domain_meta(tables.domain_app_dim).groupBy("domain_name").count().withColumnRenamed("count", "n").collect()
    }
    semi_fills = {tuple(r[k] for k in C.PERFORMANCE_KEYS): r.Fills for r in semi.collect()}
    for r in inner.collect():
        key = tuple(r[k] for k in C.PERFORMANCE_KEYS)
        if r.Fills is not None:
            assert r.Fills == semi_fills[key] * factor[r.RewrittenPageURLDomain]


def test_partition_count_has_no_effect(spark):
    tables = Tables(spark, tables_dir("sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(P.performance_rows(tables, FIRST, LAST, T1).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(P.performance_rows(tables, FIRST, LAST, T1).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
