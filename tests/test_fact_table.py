"""The fact as a catalog table, repaired snapshots, the dimension's history and the known-domain list."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans import performance as P
from adgrain.plans import reference_sql as R
from adgrain.plans import reports, trends
from adgrain.plans.fact_table import create_performance_table, sync_performance_table
from adgrain.plans.history import VERSION, DimensionHistory
from adgrain.plans.known_domains import refresh_known_domains
from adgrain.plans.repair import repair_dimension
from adgrain.sources.tables import Tables, require_valid_inputs

from .compare import assert_same, duck, spark_rows
from .conftest import tables_dir
from .frames import T1, T2, UTC

FIRST, LAST = dt.date(2025, 4, 1), dt.date(2025, 4, 4)


def test_sync_rewrites_only_the_days_that_differ(spark, scratch):
    tables, tag = Tables(spark, tables_dir("sf0.001")), uuid.uuid4().hex[:8]
    inputs = {name: f"{name}_{tag}" for name in P.FACT_INPUTS}
    for name, table in inputs.items():
        rows = getattr(tables, name)
        if name.endswith("daily"):
            rows = rows.where(F.col(C.DAY).between(FIRST, LAST) | F.col(C.DAY).isNull())
        rows.write.saveAsTable(table, path=f"{scratch}/{table}")
        setattr(tables, name, spark.table(table))
    current = P.performance_rows(tables, None, None, T1)
    day = F.col(C.DAY)
    # 1 April is missing, 2 April was appended twice, 3 April is right, 4 April lacks a row, 5 April is no longer in the facts.
    stored = current.where(day == dt.date(2025, 4, 3)).withColumn("note", F.lit("kept"))
    twice = current.where(day == dt.date(2025, 4, 2))
    fewer = current.where(day == dt.date(2025, 4, 4)).orderBy(*C.PERFORMANCE_KEYS).offset(1)
    gone = twice.withColumn(C.DAY, F.lit(dt.date(2025, 4, 5)))
    for rows in (twice, twice, fewer, gone):
        stored = stored.unionByName(rows, allowMissingColumns=True)
    target = f"performance_{tag}"
    create_performance_table(stored, target, f"{scratch}/{target}")

    rewritten = sync_performance_table(spark, target, inputs, T2)
    assert rewritten == [dt.date(2025, 4, d) for d in (1, 2, 4, 5)]
    found = spark.table(target)
    facts = [c for c in C.PERFORMANCE_COLUMNS if c not in ("created_at", "last_modified_at")]
    assert spark_rows(found.select(facts)) == spark_rows(current.select(facts))
    stamps = {(r[0], r[1].astimezone(UTC), r[2]) for r in found.select(C.DAY, "created_at", "note").distinct().collect()}
    assert stamps == {(dt.date(2025, 4, d), T1 if d == 3 else T2, "kept" if d == 3 else None) for d in (1, 2, 3, 4)}

    files = set(found.inputFiles())
    assert sync_performance_table(spark, target, inputs, T2) == []
    assert set(spark.table(target).inputFiles()) == files


def test_a_file_without_a_column_stops_the_job(spark, scratch):
    tables = Tables(spark, tables_dir("sf0.001"))
    for name in ("cpr_daily", "domain_app_dim", "device_type_dim"):
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    tables.bid_daily.write.partitionBy(C.DAY).parquet(f"{scratch}/bid_daily.parquet")
    require_valid_inputs(Tables(spark, scratch), P.FACT_INPUTS)
    short = tables.bid_daily.limit(5).drop("SpendInUSD").withColumn(C.DAY, F.lit(FIRST))
    short.write.mode("append").partitionBy(C.DAY).parquet(f"{scratch}/bid_daily.parquet")
    with pytest.raises(ValueError, match="bid_daily.SpendInUSD: None"):
        P.load_daily_performance(spark, scratch, f"{scratch}/fact", FIRST, T1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_repair_leaves_one_row_per_key_and_one_id_per_domain(spark, scratch, folder):
    root = tables_dir(folder)
    given = Tables(spark, root).domain_category_dim
    paths = repair_dimension(spark, given, f"{scratch}/one", T1)
    once = spark.read.parquet(paths.snapshot)
    had_id = once.join(given.where("uid IS NOT NULL").select(C.DOMAIN).distinct(), C.DOMAIN, "left_semi")
    columns = [C.DOMAIN, C.CATEGORY_ID, "last_modified_at", "uid"]
    assert_same(had_id.select(columns), duck(root), f"WITH r(d, c, t, uid) AS ({R.REPAIRED_KEYS}) SELECT * FROM r WHERE uid IS NOT NULL")
    assert once.select(C.DOMAIN, "uid").distinct().count() == once.select(C.DOMAIN).distinct().count()
    assert once.where("uid IS NULL").count() == 0
    assert once.drop("uid").exceptAll(given.drop("uid")).count() == 0
    aside = spark.read.parquet(paths.set_aside)
    assert spark_rows(aside) == spark_rows(given.where("DOMAIN_NAME IS NULL OR METACATEGORY_ID IS NULL"))
    again = repair_dimension(spark, once, f"{scratch}/two", T2)
    assert spark_rows(spark.read.parquet(again.snapshot)) == spark_rows(once)
    assert spark.read.parquet(again.set_aside).count() == 0


def test_history_gives_back_every_snapshot(spark, scratch):
    snapshot = Tables(spark, tables_dir("sf0.001")).domain_category_dim
    changed = snapshot.where("METACATEGORY_ID != '3'").withColumn(
        "METACATEGORY_NAME", F.when(F.col(C.CATEGORY_ID) == "5", None).otherwise(F.col("METACATEGORY_NAME"))
    )
    times = [dt.datetime(2025, 4, day, tzinfo=UTC) for day in (1, 2, 5, 6)]
    history = DimensionHistory(spark, f"{scratch}/history")
    assert history.read().count() == 0
    given = [snapshot, snapshot, changed, snapshot]
    for moment, rows in zip(times, given, strict=True):
        history.add(rows, moment)
    for moment, rows in zip(times, given, strict=True):
        want = spark_rows(rows.select(*VERSION).distinct())
        assert spark_rows(history.as_of(moment)) == want
        assert spark_rows(history.as_of(moment + dt.timedelta(hours=5))) == want
    # The unchanged snapshot opened nothing, and what came back has a row of its own.
    starts = Counter(r[0].day for r in history.read().select("valid_from").collect())
    assert starts.keys() == {1, 5, 6}
    before = spark_rows(history.read())
    with pytest.raises(ValueError, match="already holds"):
        history.add(changed, times[2])
    with pytest.raises(Exception, match="stopped"):
        stops = F.when(F.col(C.DOMAIN).isNotNull(), F.raise_error(F.lit("stopped"))).cast("string")
        history.add(snapshot.withColumn(C.DOMAIN, stops), times[3] + dt.timedelta(days=1))
    assert spark_rows(history.read()) == before


def test_known_domains_are_completed_once(spark, scratch):
    root = tables_dir("sf0.001")
    tables = Tables(spark, root)
    tables.domain_source.write.parquet(f"{scratch}/domain_source.parquet")
    found = refresh_known_domains(spark, root, f"{scratch}/domain_app_dim.parquet")
    known = tables.domain_app_dim
    added = found.exceptAll(known).collect()
    assert known.exceptAll(found).count() == 0
    names = {r[0] for r in tables.domain_source.select(C.DOMAIN).dropna().collect()} - {r[0] for r in known.select("domain_name").collect()}
    assert names and Counter(r.domain_name for r in added) == Counter(names)
    ids = [r.id for r in added]
    assert len(set(ids)) == len(ids) and min(ids) > known.agg(F.max("id")).first()[0]
    again = refresh_known_domains(spark, scratch, f"{scratch}/second")
    assert spark_rows(again) == spark_rows(found)


def test_money_reaches_the_fact_as_reported(spark):
    root = tables_dir("sf0.001")
    fact = P.performance_date_range(spark, root, dt.date(2025, 3, 31), dt.date(2025, 4, 13), T1)
    want = fact.groupBy(C.DAY).agg(*[F.sum(m).alias(m) for m in reports.MONEY])
    want = want.unpivot([C.DAY], list(reports.MONEY), "measure", "usd").select(C.DAY, "measure", F.coalesce("usd", F.lit(0)).cast("decimal(38,2)"))
    assert spark_rows(reports.performance_money_reconciliation(spark, root).select(C.DAY, "measure", "fact_usd")) == spark_rows(want)


def test_forecast_beats_last_week_and_does_not_look_ahead(spark, scratch):
    root, start = tables_dir("sf0.1"), dt.date(2025, 4, 7)
    found = trends.domain_spend_forecast(spark, root, start)
    bid = Tables(spark, root).bid_daily
    week_ago = bid.groupBy(C.FACT_DOMAIN, F.date_add(C.DAY, 7).alias(C.DAY)).agg(F.sum("SpendInUSD").alias("before"))
    error = "sum(pow(actual_usd - {}, 2))"
    both = found.join(week_ago, [C.FACT_DOMAIN, C.DAY], "left")
    ours, naive = both.agg(F.expr(error.format("forecast_usd")), F.expr(error.format("coalesce(before, 0)"))).first()
    assert ours <= 0.75 * naive
    bid.where(F.col(C.DAY) < start).write.parquet(f"{scratch}/bid_daily.parquet")
    forecast = [C.FACT_DOMAIN, C.DAY, "forecast_usd"]
    assert spark_rows(trends.domain_spend_forecast(spark, scratch, start).select(forecast)) == spark_rows(found.select(forecast))
