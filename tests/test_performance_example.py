"""The performance fact on a hand-worked example, its options and its writes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans import performance as P
from adgrain.plans.reports import fact_load_audit
from adgrain.schemas import PERFORMANCE_SCHEMA
from adgrain.sources.facts import append_fact, replace_report_days

from .frames import T1, T2, naive, tables

DAY = dt.date(2025, 4, 7)
OTHER = dt.date(2025, 4, 16)
BASE_BID = (3, 4, 1, 2, 5, 10, 4, 1, 20, 8)
ONES = (1, 1, 1, 1, 1, 1, 1, 1, 1)


def bid(domain, device, measures, day=DAY):
    return (domain, day, "web", "video", "US", device, 10, *measures)


def cpr(domain, device, placement, direct, measures, day=DAY):
    return (domain, day, "web", "video", "US", device, 10, placement, direct, *measures)


BIDS = [
    bid("a", 1, BASE_BID),
    bid("a", 1, BASE_BID),
    bid("a", 9, (1, 2, 0, 0, 0, 0, 0, 0, 0, 0)),
    bid("b", 1, (0, 0, 0, 0, 1, 4, 1, 0, 2, 3)),
    bid("c", 1, (0, 5, 0, 5, 0, 5, 0, 7, 0, 0)),
    bid("z", 1, BASE_BID),
    bid("a", 1, BASE_BID, day=OTHER),
]
CPRS = [
    cpr("a", 1, 1, True, (2, 8, 6, 4, 8, 20, 30, 9, 1)),
    cpr("a", 1, 2, False, (1, 0, 1, 0.5, 2, 5, 6, 2, 0)),
    cpr("a", 9, 1, True, ONES),
    cpr("b", 1, 1, True, (1, 4, 2, 1, 4, 5, 6, 1, 0)),
    cpr("a", 2, 1, True, ONES),
]
APPS = [("a", 1, "A", "web"), ("b", 2, "B", "web"), ("b", 2, "B", "app"), ("c", 3, None, "web")]
DEVICES = [(1, "Phone"), (2, "TV")]


@pytest.fixture()
def inputs(spark):
    return tables(spark, bid_daily=BIDS, cpr_daily=CPRS, domain_app_dim=APPS, device_type_dim=DEVICES)


def by_key(df):
    return {(r.RewrittenPageURLDomain, r.IABDeviceType, r.VideoPlcmt): r for r in df.collect()}


def test_four_rows(inputs):
    rows = by_key(P.performance_rows(inputs, DAY, DAY, T1))
    assert set(rows) == {("a", "Phone", 1), ("a", "Phone", 2), ("a", None, None), ("b", "Phone", 1)}
    a1, a2, a_null, b1 = rows[("a", "Phone", 1)], rows[("a", "Phone", 2)], rows[("a", None, None)], rows[("b", "Phone", 1)]
    assert (a1.CPRClicks, a1.Fills, float(a1.BidSpendInUSD)) == (2, 10, 16.0)
    assert [a1[k] for k in C.RATIO_COLUMNS] == [0.25, 0.5, 0.75, 75.0, 50.0, 0.5, 0.8, 2.0, 2.0]
    assert [a2[k] for k in C.RATIO_COLUMNS] == [None, 0.25, 0.5, 75.0, 50.0, 0.5, 0.8, 2.0, 8.0]
    assert (a_null.CPRClicks, a_null.Fills, float(a_null.BidSpendInUSD)) == (None, 0, 0.0)
    assert [a_null[k] for k in C.RATIO_COLUMNS] == [None, None, None, 50.0, None, None, None, None, None]
    assert (b1.CPRClicks, b1.Fills, float(b1.BidSpendInUSD)) == (2, 2, 6.0)
    assert [b1[k] for k in C.RATIO_COLUMNS] == [0.25, 0.25, 0.5, None, None, 0.25, 1.0, 0.5, 0.75]
    assert (a1.domain_id, a1.app_name, a1.PublisherAccountID) == ("1", "A", "10")
    assert a1.created_at == a1.last_modified_at == naive(T1)


def test_semi_filter_halves_b(inputs):
    rows = by_key(P.performance_rows(inputs, DAY, DAY, T1, P.SEMI_FILTER))
    b1 = rows[("b", "Phone", 1)]
    assert (b1.CPRClicks, b1.Fills, float(b1.BidSpendInUSD)) == (1, 1, 3.0)
    assert [b1[k] for k in C.RATIO_COLUMNS] == [0.25, 0.25, 0.5, None, None, 0.25, 1.0, 0.5, 0.75]


def test_null_safe_keys_fill_unknown_device(inputs):
    rows = by_key(P.performance_rows(inputs, DAY, DAY, T1, P.NULL_SAFE_KEYS))
    assert ("a", None, None) not in rows
    r = rows[("a", None, 1)]
    assert r.CPRClicks == 1 and r.ClickThroughRate == r.RevenuePerImpression == r.CostPerImpression == 1.0
    assert r.Bid_Guidance == 0.0


def test_date_range_is_union_of_days(inputs):
    both = P.performance_rows(inputs, DAY, OTHER, T1)
    days = [P.performance_rows(inputs, d, d, T1) for d in P.days_between(DAY, OTHER)]
    union = days[0]
    for d in days[1:]:
        union = union.unionByName(d)
    assert Counter(both.collect()) == Counter(union.collect())


def test_no_identical_rows_before_collapse(inputs):
    rows = P.performance_rows(inputs, DAY, OTHER, T1)
    assert rows.count() == rows.distinct().count()


def read(spark, path):
    return spark.read.schema(PERFORMANCE_SCHEMA).parquet(path)


def test_append_twice_doubles_replace_twice_does_not(spark, inputs, scratch):
    rows = P.performance_rows(inputs, DAY, DAY, T1)
    append_fact(rows, f"{scratch}/appended")
    append_fact(rows, f"{scratch}/appended")
    assert read(spark, f"{scratch}/appended").count() == 8
    replace_report_days(rows, f"{scratch}/replaced", [DAY])
    replace_report_days(P.performance_rows(inputs, DAY, DAY, T2), f"{scratch}/replaced", [DAY])
    again = read(spark, f"{scratch}/replaced")
    assert again.count() == 4
    assert {r.created_at for r in again.collect()} == {naive(T2)}


def test_replace_leaves_other_days_and_clears_empty_days(spark, inputs, scratch):
    path = f"{scratch}/fact"
    replace_report_days(P.performance_rows(inputs, DAY, OTHER, T1), path, P.days_between(DAY, OTHER))
    assert read(spark, path).where(F.col(C.DAY) == OTHER).count() == 1
    # Reload DAY only: OTHER keeps its rows and stamps.
    replace_report_days(P.performance_rows(inputs, DAY, DAY, T2), path, [DAY])
    other = read(spark, path).where(F.col(C.DAY) == OTHER).collect()
    assert [r.created_at for r in other] == [naive(T1)]
    # A day whose new result is empty is cleared.
    empty = P.performance_rows(inputs, DAY, DAY, T2).where(F.lit(False))
    assert replace_report_days(empty, path, [DAY]) == [DAY]
    assert read(spark, path).where(F.col(C.DAY) == DAY).count() == 0
    assert read(spark, path).where(F.col(C.DAY) == OTHER).count() == 1


def test_load_audit_finds_the_day_appended_twice(spark, inputs, scratch):
    path = f"{scratch}/fact"
    replace_report_days(P.performance_rows(inputs, DAY, OTHER, T1), path, P.days_between(DAY, OTHER))
    append_fact(P.performance_rows(inputs, DAY, DAY, T2), path)
    audit = {r.ReportDay: r for r in fact_load_audit(spark, path).collect()}
    assert set(audit) == {DAY, OTHER}
    doubled, once = audit[DAY], audit[OTHER]
    assert (doubled.fact_rows, doubled.distinct_keys, doubled.repeated_keys, doubled.max_copies) == (8, 4, 4, 2)
    assert doubled.load_stamps == 2
    assert (once.fact_rows, once.distinct_keys, once.repeated_keys, once.max_copies, once.load_stamps) == (1, 1, 0, 1, 1)


def test_stopped_reload_leaves_nothing_after_rerun(spark, inputs, scratch):
    path = f"{scratch}/fact"
    replace_report_days(P.performance_rows(inputs, DAY, OTHER, T1), path, P.days_between(DAY, OTHER))
    # An attempt that stops part-way through writing DAY.
    stopping = P.performance_rows(inputs, DAY, DAY, T2).where(
        F.when(F.col("RewrittenPageURLDomain") == "b", F.raise_error(F.lit("attempt stopped"))).otherwise(F.lit(True))
    )
    with pytest.raises(Exception, match="attempt stopped"):
        replace_report_days(stopping, path, [DAY])
    assert read(spark, path).where(F.col(C.DAY) == DAY).count() == 4
    replace_report_days(P.performance_rows(inputs, DAY, DAY, T2), path, [DAY])
    day = read(spark, path).where(F.col(C.DAY) == DAY).collect()
    assert len(day) == 4 and {r.created_at for r in day} == {naive(T2)}
    assert read(spark, path).where(F.col(C.DAY) == OTHER).count() == 1
