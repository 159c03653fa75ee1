"""The dimension refresh on a hand-worked example, and second runs on its result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adgrain.plans import dimension as D
from adgrain.schemas import DIMENSION_SCHEMA

from .frames import T0, T1, T2, md5_row_uid, md5_uid, naive, tables

CATEGORIES = [(1, "News", None, None), (2, "Sport", None, None)]

FEED = [
    ("a", "1", "A", None, None, None),
    ("b", "1", "B2", None, None, None),
    ("c", "1", "C", None, None, None),
    ("d", "2", None, None, None, None),
    ("e", "1, 2", "E", None, None, None),
    ("f", None, "F", None, None, None),
    ("g", "01,9", "G", None, None, None),
]


def snap_row(domain, cid, name, tier1, uid, created=T0, modified=T0):
    return (domain, cid, name, None, None, tier1, None, None, None, created, modified, uid)


SNAPSHOT = [
    snap_row("a", "1", "News", "A", "ua"),
    snap_row("b", "1", "News", "B1", "ub"),
    snap_row("c", "1", "News", None, "uc"),
    snap_row("d", "2", "Old", "D", "ud"),
    snap_row("e", "1", "News", "E", "ue"),
    snap_row("h", "1", "News", "H", "uh"),
]


def run(spark, feed, snapshot_df, run_ts, options=D.DEFAULT):
    t = tables(spark, domain_source=feed, category_dim=CATEGORIES)
    new_uid = md5_row_uid if options.uid_scope == "domain" else md5_uid
    return D.next_snapshot(t, snapshot_df, run_ts, options, new_uid)


def key_rows(df):
    return sorted(
        (r.DOMAIN_NAME, r.METACATEGORY_ID, r.METACATEGORY_NAME, r.IAB2_TIER_1_NAME, r.created_at == naive(T0), r.last_modified_at == naive(T0))
        for r in df.collect()
    )


@pytest.fixture()
def first_run(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, DIMENSION_SCHEMA)
    return run(spark, FEED, snapshot, T1).cache()


def test_first_run_gives_ten_rows(first_run):
    rows = {(r.DOMAIN_NAME, r.METACATEGORY_ID): r for r in first_run.collect()}
    assert len(first_run.collect()) == 10
    assert rows[("a", "1")].last_modified_at.year == 2025 and rows[("a", "1")].last_modified_at.month == 1
    assert rows[("b", "1")].IAB2_TIER_1_NAME == "B2" and rows[("b", "1")].uid == "ub"
    assert rows[("b", "1")].last_modified_at.month == 4 and rows[("b", "1")].created_at.month == 1
    # NULL -> value is not a change.
    assert rows[("c", "1")].IAB2_TIER_1_NAME is None and rows[("c", "1")].last_modified_at.month == 1
    # The name differs, so the NULL tier is written too.
    assert rows[("d", "2")].METACATEGORY_NAME == "Sport" and rows[("d", "2")].IAB2_TIER_1_NAME is None
    assert rows[("e", "2")].METACATEGORY_NAME == "Sport" and rows[("e", "2")].uid == "ue"
    assert rows[("f", "")].METACATEGORY_NAME is None and rows[("f", "")].IAB2_TIER_1_NAME == "F"
    assert rows[("g", "01")].METACATEGORY_NAME is None
    assert rows[("g", "9")].uid != rows[("g", "01")].uid
    assert rows[("h", "1")].IAB2_TIER_1_NAME == "H"
    new = [rows[k] for k in [("e", "2"), ("f", ""), ("g", "01"), ("g", "9")]]
    assert all(r.created_at == r.last_modified_at and r.created_at.month == 4 for r in new)


def test_rerun_changes_nothing(spark, first_run):
    second = run(spark, FEED, first_run, T2)
    assert key_rows(second) == key_rows(first_run)


def test_null_safe_rerun_fills_c(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, DIMENSION_SCHEMA)
    first = run(spark, FEED, snapshot, T1, D.NULL_SAFE).cache()
    rows = {(r.DOMAIN_NAME, r.METACATEGORY_ID): r for r in first.collect()}
    assert rows[("c", "1")].IAB2_TIER_1_NAME == "C" and rows[("c", "1")].last_modified_at == naive(T1)


def test_changed_tier_with_two_ids_fails(spark, first_run):
    feed = [r if r[0] != "g" else ("g", "01,9", "G2", None, None, None) for r in FEED]
    with pytest.raises(Exception, match="ambiguous dimension update"):
        run(spark, feed, first_run, T2).collect()


def test_changed_tier_with_domain_ids_updates_both(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, DIMENSION_SCHEMA)
    first = run(spark, FEED, snapshot, T1, D.DOMAIN_UID).cache()
    g_uids = {r.uid for r in first.where(F.col("DOMAIN_NAME") == "g").collect()}
    assert len(g_uids) == 1
    feed = [r if r[0] != "g" else ("g", "01,9", "G2", None, None, None) for r in FEED]
    second = run(spark, feed, first, T2, D.DOMAIN_UID).where(F.col("DOMAIN_NAME") == "g").collect()
    assert sorted(r.IAB2_TIER_1_NAME for r in second) == ["G2", "G2"]


def test_added_token_inserted_once_per_id(spark, first_run):
    feed = [r if r[0] != "g" else ("g", "01,9,1", "G", None, None, None) for r in FEED]
    second = run(spark, feed, first_run, T2)
    assert second.where((F.col("DOMAIN_NAME") == "g") & (F.col("METACATEGORY_ID") == "1")).count() == 2


def test_added_token_with_domain_ids_inserted_once(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, DIMENSION_SCHEMA)
    first = run(spark, FEED, snapshot, T1, D.DOMAIN_UID).cache()
    feed = [r if r[0] != "g" else ("g", "01,9,1", "G", None, None, None) for r in FEED]
    second = run(spark, feed, first, T2, D.DOMAIN_UID)
    g1 = second.where((F.col("DOMAIN_NAME") == "g") & (F.col("METACATEGORY_ID") == "1")).collect()
    assert len(g1) == 1
    assert g1[0].uid == min(r.uid for r in first.where(F.col("DOMAIN_NAME") == "g").collect())


@pytest.mark.parametrize(
    "extra, default_rows, clean_rows",
    [
        (("n", "1,1", None, None, None, None), 2, 1),
        (("n", "1,,2,", None, None, None, None), 4, 3),
        ((None, "1", None, None, None, None), 1, 0),
    ],
)
def test_source_duplicates(spark, first_run, extra, default_rows, clean_rows):
    feed = [*FEED, extra]
    domain = F.col("DOMAIN_NAME").isNull() if extra[0] is None else F.col("DOMAIN_NAME") == extra[0]
    assert run(spark, feed, first_run, T2).where(domain).count() == default_rows
    assert run(spark, feed, first_run, T2, D.CLEAN_SOURCE).where(domain).count() == clean_rows


def test_null_domain_added_on_every_run(spark, first_run):
    feed = [*FEED, (None, "1", None, None, None, None)]
    second = run(spark, feed, first_run, T2).cache()
    third = run(spark, feed, second, T2)
    assert third.where(F.col("DOMAIN_NAME").isNull()).count() == 2


def test_tab_padded_token_matches(spark, first_run):
    feed = [*FEED, ("t", "\t1 ", None, None, None, None)]
    rows = run(spark, feed, first_run, T2).where(F.col("DOMAIN_NAME") == "t").collect()
    assert [(r.METACATEGORY_ID, r.METACATEGORY_NAME) for r in rows] == [("1", "News")]


def test_minted_ids_are_uuids(spark):
    snapshot = spark.createDataFrame([], DIMENSION_SCHEMA)
    t = tables(spark, domain_source=FEED, category_dim=CATEGORIES)
    first = D.next_snapshot(t, snapshot, T1)
    uids = [r.uid for r in first.collect()]
    assert len(uids) == len(set(uids)) == 9
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    assert first.where(~F.col("uid").rlike(pattern)).count() == 0
