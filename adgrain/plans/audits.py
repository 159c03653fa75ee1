"""Data-quality audits and reports around the two jobs.

Each function reads the input tables and returns a DataFrame. Counts use
partial aggregation before any shuffle, and the few list-valued columns
collect values from a fixed-size lookup or a fixed set of column names, never
from an unbounded group.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.functions import trim_whitespace
from adgrain.operators.dimensions import explode_categories
from adgrain.operators.lookups import (
    broadcast_if_small,
    device_lookup,
    distinct_device_types,
    distinct_domain_meta,
)
from adgrain.operators.merge import (
    CHANGED,
    MATCHES,
    changed_rows,
    column_changed,
    column_list,
    merge_insert_new,
)
from adgrain.operators.metrics import ratio_metrics
from adgrain.operators.rollups import bid_rollup, cpr_rollup
from adgrain.plans.dimension import stage
from adgrain.sources.tables import Tables, validate_input_schemas


def input_schema_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Expected versus found column types of the seven input tables."""
    return validate_input_schemas(Tables(spark, tables_root))


# --- dimension snapshot ----------------------------------------------------------------


def domain_uid_multiplicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Domains whose snapshot rows carry two or more distinct surrogate ids."""
    snapshot = Tables(spark, tables_root).domain_category_dim
    per_domain = (
        snapshot.where(F.col(C.DOMAIN).isNotNull())
        .groupBy(C.DOMAIN)
        .agg(
            F.countDistinct("uid").alias("uid_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("uid").alias("smallest_uid"),
        )
    )
    return per_domain.where(F.col("uid_count") >= 2)


def duplicate_dimension_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    """(domain, category id) keys held by more than one snapshot row."""
    snapshot = Tables(spark, tables_root).domain_category_dim
    variants = snapshot.groupBy(*C.DIMENSION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    groups = variants.groupBy(C.DOMAIN, C.CATEGORY_ID).agg(
        F.sum("_rows").alias("row_count"),
        F.size(F.collect_set("uid")).cast("bigint").alias("uid_count"),
        F.count(F.lit(1)).alias("_variants"),
    )
    return groups.where(F.col("row_count") >= 2).select(
        C.DOMAIN, C.CATEGORY_ID, "row_count", "uid_count", (F.col("_variants") == 1).alias("identical_rows")
    )


def stale_dimension_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Snapshot rows whose key the feed no longer has, never deleted by the refresh."""
    tables = Tables(spark, tables_root)
    snapshot = tables.domain_category_dim
    tokens = explode_categories(tables.domain_source)
    feed_keys = tokens.select(C.DOMAIN, C.CATEGORY_ID)
    feed_domains = tables.domain_source.select(F.col(C.DOMAIN).alias("_feed_domain")).distinct()
    stale = snapshot.join(feed_keys, on=C.DIM_KEYS, how="left_anti")
    marked = stale.join(feed_domains, stale[C.DOMAIN] == feed_domains["_feed_domain"], "left")
    return marked.select(
        C.DOMAIN, C.CATEGORY_ID, "uid", "last_modified_at", F.col("_feed_domain").isNotNull().alias("domain_in_feed")
    )


def _snapshot_changes(spark: SparkSession, tables_root: str):
    tables = Tables(spark, tables_root)
    snapshot = tables.domain_category_dim
    return snapshot, stage(tables, snapshot)


def dimension_change_preview(spark: SparkSession, tables_root: str) -> DataFrame:
    """Snapshot rows the next refresh updates and the tracked columns that change."""
    snapshot, staged = _snapshot_changes(spark, tables_root)
    flagged = changed_rows(snapshot, staged)
    changed = column_list([(c, column_changed(c)) for c in C.TRACKED])
    return flagged.where(F.col(CHANGED)).select(
        C.DOMAIN, C.CATEGORY_ID, "uid", changed.alias("changed_columns"), F.col(MATCHES).alias("staged_matches")
    )


def missed_null_fills(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows left NULL in a tracked column although a partner now has a value."""
    snapshot, staged = _snapshot_changes(spark, tables_root)
    flagged = changed_rows(snapshot, staged)
    fills = [(c, F.col(c).isNull() & (F.coalesce(F.col(f"_n_{c}"), F.lit(0)) > 0)) for c in C.TRACKED]
    any_fill = reduce(or_, [flag for _, flag in fills])
    return flagged.where(~F.col(CHANGED) & any_fill).select(
        C.DOMAIN, C.CATEGORY_ID, "uid", column_list(fills).alias("missing_columns")
    )


def merge_conflict_check(spark: SparkSession, tables_root: str) -> DataFrame:
    """Keys matched by two or more staged rows, and whether the refresh would
    have to update them (and therefore fail)."""
    snapshot, staged = _snapshot_changes(spark, tables_root)
    flagged = changed_rows(snapshot, staged).where(F.col(MATCHES) >= 2)
    return flagged.groupBy(*C.DIM_KEYS).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.max(MATCHES).alias("staged_rows"),
        F.bool_or(CHANGED).alias("would_update"),
    )


def domain_dim_change_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """One row: snapshot rows, updated, unchanged, inserted, result rows and
    whether the refresh would fail."""
    snapshot, staged = _snapshot_changes(spark, tables_root)
    flagged = changed_rows(snapshot, staged)
    existing = flagged.select(
        F.lit(1).alias("snap"),
        F.col(CHANGED).cast("int").alias("upd"),
        F.lit(0).alias("ins"),
        (F.col(CHANGED) & (F.col(MATCHES) > 1)).alias("fail"),
    )
    inserted = merge_insert_new(snapshot, staged).select(
        F.lit(0).alias("snap"), F.lit(0).alias("upd"), F.lit(1).alias("ins"), F.lit(False).alias("fail")
    )
    totals = existing.unionByName(inserted).agg(
        F.coalesce(F.sum("snap"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.coalesce(F.sum("upd"), F.lit(0)).cast("bigint").alias("updated_rows"),
        F.coalesce(F.sum("ins"), F.lit(0)).cast("bigint").alias("inserted_rows"),
        F.coalesce(F.bool_or("fail"), F.lit(False)).alias("would_fail"),
    )
    return totals.select(
        "snapshot_rows",
        "updated_rows",
        (F.col("snapshot_rows") - F.col("updated_rows")).alias("unchanged_rows"),
        "inserted_rows",
        (F.col("snapshot_rows") + F.col("inserted_rows")).alias("result_rows"),
        "would_fail",
    )


def unmatched_category_tokens(spark: SparkSession, tables_root: str) -> DataFrame:
    """Feed category tokens that match no category id, with their kind."""
    tables = Tables(spark, tables_root)
    tokens = explode_categories(tables.domain_source).select(C.DOMAIN, C.CATEGORY_ID)
    ids = broadcast_if_small(
        tables.category_dim.select(F.col("UID").cast("string").alias("_id_text"))
        .where(F.col("_id_text").isNotNull())
        .distinct(),
        source=tables.category_dim,
    )
    unmatched = tokens.join(ids, tokens[C.CATEGORY_ID] == ids["_id_text"], "left_anti")
    per_token = unmatched.groupBy(C.CATEGORY_ID).agg(
        F.count(F.lit(1)).alias("token_rows"), F.countDistinct(C.DOMAIN).alias("domains")
    )
    stripped = per_token.withColumn("_stripped", F.regexp_replace(C.CATEGORY_ID, "^0+", ""))
    ids2 = ids.withColumnRenamed("_id_text", "_zero_match")
    marked = stripped.join(ids2, stripped["_stripped"] == ids2["_zero_match"], "left")
    token = F.col(C.CATEGORY_ID)
    kind = (
        F.when(token == "", "empty")
        .when(token.rlike("^0[0-9]*$") & F.col("_zero_match").isNotNull(), "leading_zero")
        .otherwise("unknown")
    )
    return marked.select(C.CATEGORY_ID, "token_rows", "domains", kind.alias("kind"))


# --- facts and lookups ----------------------------------------------------------------


def domain_meta_fanout(spark: SparkSession, tables_root: str) -> DataFrame:
    """Known domains with several known-domain rows and the traffic they touch."""
    tables = Tables(spark, tables_root)
    meta = distinct_domain_meta(tables.domain_app_dim)
    fanout = (
        meta.where(F.col("domain_name").isNotNull())
        .groupBy("domain_name")
        .agg(F.count(F.lit(1)).alias("meta_rows"), F.countDistinct("domain_id").alias("domain_ids"))
        .where(F.col("meta_rows") >= 2)
    )
    bid = tables.bid_daily.groupBy(F.col(C.FACT_DOMAIN).alias("_d")).agg(F.count(F.lit(1)).alias("bid_rows"))
    cpr = tables.cpr_daily.groupBy(F.col(C.FACT_DOMAIN).alias("_e")).agg(F.count(F.lit(1)).alias("cpr_rows"))
    out = fanout.join(bid, fanout["domain_name"] == bid["_d"], "left").join(cpr, fanout["domain_name"] == cpr["_e"], "left")
    return out.select(
        "domain_name",
        "meta_rows",
        "domain_ids",
        F.coalesce("bid_rows", F.lit(0)).alias("bid_rows"),
        F.coalesce("cpr_rows", F.lit(0)).alias("cpr_rows"),
    )


def _normalized_domain(col):
    return F.regexp_replace(F.lower(trim_whitespace(col)), r"^www\.", "")


def unknown_fact_domains(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fact traffic dropped because its domain is not a known domain."""
    tables = Tables(spark, tables_root)
    known = tables.domain_app_dim.select(F.col("domain_name").alias("_known")).where(F.col("_known").isNotNull()).distinct()

    def per_day(fact: DataFrame, name: str) -> DataFrame:
        counts = fact.groupBy(C.FACT_DOMAIN, C.DAY).agg(F.count(F.lit(1)).alias("fact_rows"))
        unknown = counts.join(known, counts[C.FACT_DOMAIN] == known["_known"], "left_anti")
        return unknown.select(F.lit(name).alias("fact_table"), C.FACT_DOMAIN, C.DAY, "fact_rows")

    unknown = per_day(tables.cpr_daily, "cpr_daily").unionByName(per_day(tables.bid_daily, "bid_daily"))
    lowered = unknown.withColumn("_norm", _normalized_domain(F.col(C.FACT_DOMAIN)))
    known2 = known.withColumnRenamed("_known", "_match")
    marked = lowered.join(known2, lowered["_norm"] == known2["_match"], "left")
    return marked.select(
        "fact_table", C.FACT_DOMAIN, C.DAY, "fact_rows", F.col("_match").isNotNull().alias("known_lowercase")
    )


def device_type_anomalies(spark: SparkSession, tables_root: str) -> DataFrame:
    """Device ids of the facts against the device lookup."""
    tables = Tables(spark, tables_root)
    devices = distinct_device_types(tables.device_type_dim).where(
        F.col("id").isNotNull() & F.col("type_name").isNotNull()
    )
    ids_per_name = devices.groupBy("type_name").agg(F.countDistinct("id").alias("_ids"))
    names = (
        devices.join(ids_per_name, "type_name")
        .groupBy(F.col("id").alias("_id"))
        .agg(
            F.sort_array(F.collect_set("type_name")).alias("_names"),
            F.max("_ids").alias("_max_ids"),
        )
    )
    cpr = tables.cpr_daily.groupBy(F.col(C.DEVICE).alias("device_id")).agg(F.count(F.lit(1)).alias("cpr_rows"))
    bid = tables.bid_daily.groupBy(F.col(C.DEVICE).alias("device_id")).agg(F.count(F.lit(1)).alias("bid_rows"))
    both = (
        cpr.select("device_id", "cpr_rows", F.lit(0).cast("bigint").alias("bid_rows"))
        .unionByName(bid.select("device_id", F.lit(0).cast("bigint").alias("cpr_rows"), "bid_rows"))
        .groupBy("device_id")
        .agg(F.sum("cpr_rows").alias("cpr_rows"), F.sum("bid_rows").alias("bid_rows"))
    )
    joined = both.join(broadcast_if_small(names, source=tables.device_type_dim), both["device_id"] == names["_id"], "left")
    found = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    status = (
        F.when(F.size(found) == 0, "unknown")
        .when(F.size(found) >= 2, "several_names")
        .when(F.col("_max_ids") >= 2, "shared_name")
        .otherwise("ok")
    )
    return joined.select("device_id", found.alias("names"), "cpr_rows", "bid_rows", status.alias("status"))


def _rollups(tables: Tables):
    meta = distinct_domain_meta(tables.domain_app_dim)
    devices = device_lookup(tables.device_type_dim)
    return bid_rollup(tables.bid_daily, meta, devices), cpr_rollup(tables.cpr_daily, meta, devices)


def cpr_only_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """CPR groups the performance fact loses: no bid group on the seven keys."""
    bid, cpr = _rollups(Tables(spark, tables_root))
    lost = cpr.join(bid.select(*C.BID_KEYS), on=C.BID_KEYS, how="left_anti")
    return lost.select(
        *C.CPR_KEYS, "Clicks", "CPRMarketImpressions", "CPRMarketDemandPartnerSpendInUSD", "CPRMarketPublisherRevenueInUSD"
    )


def bid_groups_without_cpr(spark: SparkSession, tables_root: str) -> DataFrame:
    """Bid groups that reach the fact without CPR measures, and whether a NULL key is why."""
    bid, cpr = _rollups(Tables(spark, tables_root))
    alone = bid.join(cpr.select(*C.BID_KEYS), on=C.BID_KEYS, how="left_anti")
    null_key = reduce(or_, [F.col(k).isNull() for k in C.BID_KEYS])
    return alone.select(*C.BID_KEYS, null_key.alias("null_key"), "Fills", "Impressions", "BidSpendInUSD")


def approx_distinct_domains_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """Approximate distinct domains with bid traffic per day and channel.

    A HyperLogLog sketch of 2**14 registers has a standard error below 1%,
    and keeps the values of small groups themselves, so that these hardly err.
    """
    bid = Tables(spark, tables_root).bid_daily
    return bid.groupBy(C.DAY, "IABDistributionChannel").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(C.FACT_DOMAIN, 14)), F.lit(0)).alias("approx_domains"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def approx_bid_cpm_quantiles(spark: SparkSession, tables_root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of bid_cpm over bid groups per day.

    ``percentile_approx`` returns values of the data with a rank error of at
    most n / accuracy, i.e. 0.01% at the default.
    """
    tables = Tables(spark, tables_root)
    meta = distinct_domain_meta(tables.domain_app_dim)
    devices = device_lookup(tables.device_type_dim)
    groups = ratio_metrics(bid_rollup(tables.bid_daily, meta, devices), ["bid_cpm"]).where(F.col("bid_cpm").isNotNull())
    q = F.percentile_approx("bid_cpm", [0.5, 0.9], accuracy)
    per_day = groups.groupBy(C.DAY).agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
    return per_day.select(C.DAY, "value_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))



def dimension_id_consolidation(spark: SparkSession, tables_root: str) -> DataFrame:
    """Snapshot rows that would move to another surrogate id if each domain kept its smallest one."""
    rows = Tables(spark, tables_root).domain_category_dim.where(F.col(C.DOMAIN).isNotNull() & F.col("uid").isNotNull())
    kept = rows.groupBy(C.DOMAIN).agg(F.min("uid").alias("kept_uid"), F.max("uid").alias("_last"))
    kept = kept.where("kept_uid != _last").drop("_last")
    return rows.join(kept, C.DOMAIN).where("uid != kept_uid").select(C.DOMAIN, C.CATEGORY_ID, "uid", "kept_uid")


# The same rows in DuckDB.
ROWS_TO_MOVE_TO_THE_SMALLEST_ID = """
SELECT DOMAIN_NAME, METACATEGORY_ID, uid, kept FROM (
    SELECT *, min(uid) OVER (PARTITION BY DOMAIN_NAME) AS kept FROM domain_category_dim WHERE DOMAIN_NAME IS NOT NULL
) WHERE uid <> kept
"""
