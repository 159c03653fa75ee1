"""Queries over the facts against the row-by-row model, on small tables and on tables full of NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from adgrain import columns as C
from adgrain.operators.metrics import BID_RATIOS, CPR_RATIOS
from adgrain.plans import audits, performance as P
from adgrain.sources.tables import Tables

from .compare import _norm, spark_rows
from .conftest import tables_dir
from .fact_model import FactModel

RUN_TS = dt.datetime(2025, 4, 14, 6, 0, tzinfo=dt.timezone.utc)
DAY, FIRST, LAST = dt.date(2025, 4, 7), dt.date(2025, 3, 31), dt.date(2025, 4, 13)
FOLDERS = ["sf0.001", *(["odd"] if os.path.isdir(tables_dir("odd")) else [])]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def model(spark, root):
    return FactModel(Tables(spark, root))


def assert_rows(df, rows):
    want = Counter(tuple(_norm(r[c]) for c in df.columns) for r in rows)
    got = spark_rows(df)
    assert want and got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize(
    "first, last, options",
    [
        (FIRST, LAST, P.DEFAULT),
        (DAY, DAY, P.SEMI_FILTER),
        (DAY, DAY, P.NULL_SAFE_KEYS),
        (DAY, DAY, P.ALL_FIXES),
    ],
)
def test_fact_rows(spark, root, first, last, options):
    model = FactModel(Tables(spark, root), first, last, options.domain_filter == "semi", options.null_safe_keys)
    stamps = {"created_at": RUN_TS, "last_modified_at": RUN_TS}
    assert_rows(
        P.performance_date_range(spark, root, first, last, RUN_TS, options), [r | stamps for r in model.fact() if r["active"]]
    )


def test_rows_by_activity(spark, root, model):
    fact = model.fact()
    assert_rows(P.all_days_ratio_metrics(spark, root), fact)
    assert_rows(P.inactive_performance_rows(spark, root), [r for r in fact if not r["active"]])
    assert_rows(P.fact_row_copies(spark, root), [r for r in fact if r["active"]])


def test_rollups_and_their_ratios(spark, root, model):
    assert_rows(P.all_days_cpr_rollup(spark, root), model.cpr)
    assert_rows(P.all_days_bid_rollup(spark, root), model.bid)
    assert_rows(P.cpr_metrics_daily(spark, root), [model.rated(r, CPR_RATIOS) for r in model.cpr])
    assert_rows(P.bid_metrics_daily(spark, root), [model.rated(r, BID_RATIOS) for r in model.bid])


def test_joined_groups(spark, root, model):
    pairs = model.pairs()
    assert_rows(P.bid_groups_with_cpr_slices(spark, root), pairs)
    assert_rows(P.bid_guidance(spark, root), [model.rated(r, ["Bid_Guidance"]) for r in pairs])
    text = lambda value: None if value is None else str(value)
    attributes = [
        r | {"domain_id": text(i), "app_name": app, "SourceTable": feed, "PublisherAccountID": text(r["PublisherAccountID"])}
        for r in model.bid
        for i, app, feed in model.known[r[C.FACT_DOMAIN]]
    ]
    assert_rows(P.bid_groups_with_domain_attrs(spark, root), attributes)


def test_groups_without_a_partner(spark, root, model):
    key = lambda r: tuple(r[k] for k in C.BID_KEYS)
    bids, cprs = {key(r) for r in model.bid}, {key(r) for r in model.cpr}
    assert_rows(audits.cpr_only_groups(spark, root), [r for r in model.cpr if None in key(r) or key(r) not in bids])
    alone = [r | {"null_key": None in key(r)} for r in model.bid if None in key(r) or key(r) not in cprs]
    assert_rows(audits.bid_groups_without_cpr(spark, root), alone)


def test_lookups_applied_to_bid_rows(spark, root, model):
    rows = [r.asDict() for r in Tables(spark, root).bid_daily.collect()]
    known = [r for r in rows for _ in model.known.get(r[C.FACT_DOMAIN], ())]
    assert_rows(P.bid_rows_of_known_domains(spark, root), known)
    named = [r | {C.DEVICE: name} for r in rows for name in model.names.get(r[C.DEVICE], {None})]
    assert_rows(P.bid_rows_with_device_names(spark, root), named)


def test_domains_known_several_times(spark, root, model):
    count = lambda name: Counter(r[0] for r in getattr(Tables(spark, root), name).select(C.FACT_DOMAIN).collect())
    bid, cpr = count("bid_daily"), count("cpr_daily")
    expected = [
        {"domain_name": d, "meta_rows": len(k), "domain_ids": len({i for i, _, _ in k} - {None}), "bid_rows": bid[d], "cpr_rows": cpr[d]}
        for d, k in model.known.items()
        if len(k) > 1
    ]
    assert_rows(audits.domain_meta_fanout(spark, root), expected)


def test_filtered_fact_rows_are_planned_quickly(spark, root):
    rows = P.performance_date_range(spark, root, FIRST, LAST, RUN_TS).where("Fills > 5").where(f"ReportDay = '{DAY}'")
    began = dt.datetime.now()
    rows.where("Impressions > 1")._jdf.queryExecution().executedPlan()
    assert (dt.datetime.now() - began).total_seconds() < 15
