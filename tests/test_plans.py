"""Plan checks: filters reach the scans; no cross products or Python in the plans."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.rollups import join_domains
from adgrain.plans import audits
from adgrain.plans import dimension as D
from adgrain.plans import performance as P
from adgrain.sources.tables import Tables

from .conftest import tables_dir
from .frames import T1

DAY = dt.date(2025, 4, 7)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_pushes_the_day_into_both_scans(spark):
    plan = physical(P.performance_rows(Tables(spark, tables_dir("sf0.01")), DAY, DAY, T1))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ReportDay" in line]
    assert len(scans) == 2
    assert all("EqualTo(ReportDay,2025-04-07)" in line for line in scans)
    assert not [word for word in FORBIDDEN if word in plan]


def test_fact_scans_read_only_used_columns(spark):
    plan = physical(P.performance_rows(Tables(spark, tables_dir("sf0.01")), DAY, DAY, T1))
    (lookup,) = [line for line in plan.splitlines() if "FileScan parquet" in line and "domain_app_dim" in line]
    assert "SourceTable" in lookup and "ReadSchema: struct<domain_name:string,id:bigint,APP_NAME:string,SourceTable:string>" in lookup


def test_refresh_plan_has_no_pairs_or_python(spark):
    tables = Tables(spark, tables_dir("sf0.01"))
    plan = physical(D.next_snapshot(tables, tables.domain_category_dim, T1))
    assert not [word for word in FORBIDDEN if word in plan]


def test_a_hot_domain_is_joined_by_several_tasks(spark):
    groups = spark.range(4000).selectExpr(
        "'hot.example' AS RewrittenPageURLDomain", "DATE '2025-04-01' AS ReportDay", "cast(id AS string) AS UserGeoCountry",
        "'video' AS IABMediaSubtype", "'web' AS IABDistributionChannel", "'tv' AS IABDeviceType", "id AS PublisherAccountID",
    )
    domains = spark.createDataFrame([("hot.example", 2)], "domain_name string, _meta_rows int").hint("merge")
    merged_partitions = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged_partitions)
    spark.conf.set(merged_partitions, "false")
    try:
        spread = join_domains(groups, domains).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merged_partitions, before)
    assert sum(r["count"] for r in spread) == 4000
    assert len(spread) > 2 and max(r["count"] for r in spread) < 3000
    slots = groups.select(F.pmod(F.xxhash64(*C.BID_KEYS[1:]), F.lit(8)).alias("slot")).groupBy("slot").count().collect()
    assert len(slots) == 8 and max(r["count"] for r in slots) < 700


def test_bid_groups_without_cpr_send_no_domains_to_every_executor(spark):
    plan = physical(audits.bid_groups_without_cpr(spark, tables_dir("sf0.01")))
    assert "Generate explode" in plan and not re.search(r"BroadcastHashJoin .*_domain_slot", plan)


def test_cpr_only_groups_send_no_domains_to_every_executor(spark):
    plan = physical(audits.cpr_only_groups(spark, tables_dir("sf0.01")))
    assert "Generate explode" in plan and not re.search(r"BroadcastHashJoin .*_domain_slot", plan)
