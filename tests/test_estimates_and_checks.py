"""Queries without an exact reference statement: estimates, schema checks and minted ids."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from adgrain.plans.performance import bid_metrics_daily
from adgrain.plans import audits, dimension
from adgrain.sources.tables import Tables, require_valid_inputs

from .compare import duck
from .conftest import tables_dir
from .frames import frame

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f)) or f == "sf0.01"]
UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_domains_within_five_percent(spark, folder):
    root = tables_dir(folder)
    exact = {
        (day, channel): (domains, rows)
        for day, channel, domains, rows in duck(root).execute(
            "SELECT ReportDay, IABDistributionChannel, COUNT(DISTINCT RewrittenPageURLDomain), COUNT(*) "
            "FROM bid_daily GROUP BY ALL"
        ).fetchall()
    }
    got = audits.approx_distinct_domains_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        domains, rows = exact[(r.ReportDay, r.IABDistributionChannel)]
        assert r.fact_rows == rows
        assert abs(r.approx_domains - domains) <= 0.05 * domains


def test_small_groups_of_domains_hardly_err(spark, scratch):
    # Made up for the test: 3,000 groups of 10 to 20 domains.
    groups = spark.range(3000).selectExpr("cast(id AS string) AS IABDistributionChannel", "10 + id % 11 AS n")
    rows = groups.selectExpr("*", "explode(sequence(1, n)) AS k").selectExpr(
        "DATE '2025-04-01' AS ReportDay", "IABDistributionChannel",
        "concat('d', k, '.', IABDistributionChannel, '.example') AS RewrittenPageURLDomain",
    )
    rows.write.parquet(f"{scratch}/bid_daily.parquet")
    got = audits.approx_distinct_domains_daily(spark, scratch)
    assert got.where("abs(approx_domains - fact_rows) > 0.05 * fact_rows").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_bid_cpm_quantiles_are_values_near_their_ranks(spark, folder):
    root = tables_dir(folder)
    values = {}
    for day, v in bid_metrics_daily(spark, root).where("bid_cpm IS NOT NULL").select("ReportDay", "bid_cpm").collect():
        values.setdefault(day, []).append(v)
    got = audits.approx_bid_cpm_quantiles(spark, root).collect()
    assert {r.ReportDay for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.ReportDay])
        n = len(ordered)
        assert r.value_count == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, q, rel_tol=1e-12, abs_tol=1e-12)]
            assert positions, f"{q} is not one of the day's values"
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_schema_report_on_delivered_tables(spark):
    report = audits.input_schema_report(spark, tables_dir("sf0.01")).collect()
    assert len(report) == 63
    assert all(r.ok for r in report)


def test_schema_report_flags_mistyped_and_missing_tables(spark, scratch):
    # Made up for the test: a category lookup whose id column was written as text, and no other table.
    bad = frame(spark, "category_dim", [(1, "News", None, None)]).withColumnRenamed("UID", "uid")
    bad = bad.withColumn("uid", F.col("uid").cast("string"))
    bad.write.parquet(f"{scratch}/category_dim.parquet")
    rows = {(r.table_name, r.column_name): r for r in audits.input_schema_report(spark, scratch).collect()}
    uid = rows[("category_dim", "UID")]
    assert (uid.found_type, uid.ok) == ("string", False)
    assert rows[("category_dim", "METACATEGORY_NAME")].ok
    assert rows[("bid_daily", "Fills")].found_type is None
    with pytest.raises(ValueError, match="category_dim.UID"):
        require_valid_inputs(Tables(spark, scratch), ["category_dim"])


def test_surrogate_keys_reuse_or_mint(spark):
    root = tables_dir("sf0.01")
    keys = dimension.feed_token_uids(spark, root).cache()
    snapshot = Tables(spark, root).domain_category_dim
    # A NULL domain never matches, so its snapshot ids are never reused.
    known = {
        (r.DOMAIN_NAME, r.uid)
        for r in snapshot.where(F.col("uid").isNotNull() & F.col("DOMAIN_NAME").isNotNull()).collect()
    }
    known_domains = {d for d, _ in known}
    rows = keys.collect()
    tokens = dimension.feed_tokens(spark, root).collect()
    per_domain = {}
    for d, _ in known:
        per_domain[d] = per_domain.get(d, 0) + 1
    assert len(rows) == sum(per_domain.get(t.DOMAIN_NAME, 1) if t.DOMAIN_NAME in known_domains else 1 for t in tokens)
    minted = [r.UID for r in rows if not r.reused]
    assert all((r.DOMAIN_NAME, r.UID) in known for r in rows if r.reused)
    assert all(r.DOMAIN_NAME not in known_domains for r in rows if not r.reused)
    assert len(set(minted)) == len(minted)
    assert not set(minted) & {u for _, u in known}
    assert keys.where(~F.col("reused") & ~F.col("UID").rlike(UUID)).count() == 0
