"""Each query against its independent DuckDB statement, on two sets of tables.

``sf0.01`` is the regular data; ``odd`` (when present) holds extra NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans import audits, dimension, known_domains, performance, reports, trends
from adgrain.plans import reference_sql as R
from adgrain.sources.tables import Tables

from .compare import assert_same, duck
from .conftest import tables_dir
from .frames import md5_row_uid, md5_uid

RUN_TS = dt.datetime(2025, 4, 14, 6, 0, tzinfo=dt.timezone.utc)
TS = "2025-04-14 06:00:00"

def _rounded_drivers(spark, root):
    drivers = trends.revenue_change_drivers(spark, root, dt.date(2025, 4, 7))
    return drivers.select(*drivers.columns[:3], *[F.round(F.col(c) + 1e-9, 6).alias(c) for c in drivers.columns[3:]])


CASES = {
    "distinct_domain_meta": (performance.known_domain_meta, R.DISTINCT_DOMAIN_META, {}),
    "unknown_fact_domains": (audits.unknown_fact_domains, R.UNKNOWN_FACT_DOMAINS, {}),
    "device_type_anomalies": (audits.device_type_anomalies, R.DEVICE_TYPE_ANOMALIES, {}),
    "explode_categories": (dimension.feed_tokens, R.EXPLODE_CATEGORIES, {}),
    "category_lookup": (dimension.feed_token_categories, R.CATEGORY_LOOKUP, {}),
    "distinct_domain_uids": (dimension.snapshot_domain_uids, R.DISTINCT_DOMAIN_UIDS, {}),
    "domain_uid_multiplicity": (audits.domain_uid_multiplicity, R.DOMAIN_UID_MULTIPLICITY, {}),
    "duplicate_dimension_keys": (audits.duplicate_dimension_keys, R.DUPLICATE_DIMENSION_KEYS, {}),
    "stale_dimension_rows": (audits.stale_dimension_rows, R.STALE_DIMENSION_ROWS, {}),
    "unmatched_category_tokens": (audits.unmatched_category_tokens, R.UNMATCHED_CATEGORY_TOKENS, {}),
    "merge_match_pairs": (dimension.snapshot_match_pairs, R.MERGE_MATCH_PAIRS, {}),
    "merge_keep_rest": (dimension.rows_untouched, R.MERGE_KEEP_REST, {}),
    "merge_update_changed": (lambda s, d: dimension.rows_updated(s, d, RUN_TS), R.MERGE_UPDATE_CHANGED, {"run_ts": TS}),
    "dimension_change_preview": (audits.dimension_change_preview, R.DIMENSION_CHANGE_PREVIEW, {}),
    "missed_null_fills": (audits.missed_null_fills, R.MISSED_NULL_FILLS, {}),
    "merge_conflict_check": (audits.merge_conflict_check, R.MERGE_CONFLICT_CHECK, {}),
    "domain_dim_change_summary": (audits.domain_dim_change_summary, R.DOMAIN_DIM_CHANGE_SUMMARY, {}),
    "duplicate_fact_deliveries": (reports.duplicate_fact_deliveries, R.DUPLICATE_FACT_DELIVERIES, {}),
    "domain_daily_totals": (reports.domain_daily_totals, R.DOMAIN_DAILY_TOTALS, {}),
    "dimension_id_consolidation": (audits.dimension_id_consolidation, audits.ROWS_TO_MOVE_TO_THE_SMALLEST_ID, {}),
    "category_performance": (
        lambda s, d: reports.category_performance_daily(s, d).drop(*C.RATIO_COLUMNS),
        reports.CATEGORY_SUMS_DAILY,
        {},
    ),
    "money_before_the_fact": (
        lambda s, d: reports.performance_money_reconciliation(s, d).drop("fact_usd"),
        R.MONEY_BEFORE_THE_FACT,
        {},
    ),
    "totals_by_level": (
        lambda s, d: reports.performance_totals_by_level(s, d).select(
            *reports.LEVEL_KEYS, *reports.LEVEL_KEYS.values(), "domains", "CPRClicks", "CPRAllRequests", "Impressions", "BidSpendInUSD"
        ),
        R.TOTALS_BY_LEVEL,
        {},
    ),
    "lookalike_domains": (known_domains.lookalike_domains, R.LOOKALIKES, {}),
    "revenue_change_drivers": (_rounded_drivers, R.REVENUE_DRIVERS, {}),
    "domain_traffic_breaks": (
        lambda s, d: trends.domain_traffic_breaks(s, d, dt.date(2025, 3, 31), dt.date(2025, 4, 13), 43),
        R.TRAFFIC_BREAKS,
        {},
    ),
    "staged_rows_md5_ids": (
        lambda s, d: dimension.stage(Tables(s, d), Tables(s, d).domain_category_dim, RUN_TS, new_uid=md5_uid),
        R.STAGED_ROWS_MD5_IDS,
        {"run_ts": TS},
    ),
}


def _refresh(options):
    new_uid = md5_row_uid if options.uid_scope == "domain" else md5_uid

    def run(spark, root):
        tables = Tables(spark, root)
        return dimension.next_snapshot(tables, tables.domain_category_dim, RUN_TS, options, new_uid)

    return run


# refresh variant -> (query, statement, statement telling whether it must fail)
REFRESHES = {
    "default": (_refresh(dimension.DEFAULT), R.NEXT_SNAPSHOT_MD5_IDS, R.WOULD_FAIL),
    "null_safe": (_refresh(dimension.NULL_SAFE), R.NEXT_SNAPSHOT_NULL_SAFE_MD5_IDS, R.WOULD_FAIL_NULL_SAFE),
    "clean_source": (_refresh(dimension.CLEAN_SOURCE), R.NEXT_SNAPSHOT_CLEAN_SOURCE_MD5_IDS, R.WOULD_FAIL_CLEAN_SOURCE),
    "domain_uid": (_refresh(dimension.DOMAIN_UID), R.NEXT_SNAPSHOT_DOMAIN_UID_MD5_IDS, R.WOULD_FAIL_DOMAIN_UID),
    "all_fixes": (_refresh(dimension.ALL_FIXES), R.NEXT_SNAPSHOT_ALL_FIXES_MD5_IDS, R.WOULD_FAIL_ALL_FIXES),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f)) or f == "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference(spark, case, folder):
    query, sql, params = CASES[case]
    root = tables_dir(folder)
    con = duck(root)
    if case in FAIL_WHEN_AMBIGUOUS and con.execute(R.DOMAIN_DIM_CHANGE_SUMMARY).fetchone()[-1]:
        with pytest.raises(Exception, match="ambiguous dimension update"):
            query(spark, root).collect()
        return
    rows = assert_same(query(spark, root), con, R.bind(sql, **params))
    assert rows > 0


# Queries that must fail when a row to be updated has several staged partners.
FAIL_WHEN_AMBIGUOUS = {"merge_update_changed"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("variant", sorted(REFRESHES))
def test_refresh_matches_reference(spark, variant, folder):
    query, sql, fails = REFRESHES[variant]
    root = tables_dir(folder)
    con = duck(root)
    if con.execute(fails).fetchone()[0]:
        with pytest.raises(Exception, match="ambiguous dimension update"):
            query(spark, root).collect()
        return
    assert assert_same(query(spark, root), con, R.bind(sql, run_ts=TS)) > 0
