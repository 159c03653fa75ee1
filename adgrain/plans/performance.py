"""The daily domain performance fact and the queries around it.

Plan shape (one lazy DataFrame, one pass over each fact):

    bid_daily -> day filter (pushed into the scan) -> device name -> sums by 7 keys --+
                                                                                     +- left join on 7 keys
    cpr_daily -> day filter (pushed into the scan) -> device name -> sums by 9 keys --+
        -> join to (domain, id, app) rows of the known-domain list, with their factor
        -> scale sums by the factor -> nine ratios -> activity filter -> 39 columns

Two rewrites keep the result equal to the straightforward plan:

* Facts are summed before they meet the known-domain list. Joining every row
  to each known-domain row of its domain would multiply the domain's sums by
  its number n of known-domain rows; multiplying the sums by n gives the same
  numbers without repeating or shuffling raw rows by domain.
* Identical output rows only come from known-domain rows that differ just in
  their source feed, so joining distinct (domain, id, app) rows makes the final
  39-column duplicate removal unnecessary.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.lookups import (
    device_lookup,
    distinct_domain_meta,
    known_domain_join,
    name_devices,
)
from adgrain.operators.metrics import BID_RATIOS, CPR_RATIOS, is_active, ratio_metrics
from adgrain.operators.rollups import (
    attach_domain_attrs,
    bid_rollup,
    cpr_rollup,
    domain_attributes,
    fact_to_fact_join,
    join_domains,
    scale_sums,
    sum_by,
)
from adgrain.sources.facts import append_fact, replace_report_days
from adgrain.sources.tables import Tables, require_valid_inputs

FACT_INPUTS = ["domain_app_dim", "device_type_dim", "cpr_daily", "bid_daily"]


@dataclass(frozen=True)
class PerformanceOptions:
    """``domain_filter='semi'`` keeps a fact row once per known domain instead
    of once per known-domain row; ``null_safe_keys`` lets NULL key values match
    in the bid-to-CPR join."""

    domain_filter: str = "inner"
    null_safe_keys: bool = False


DEFAULT = PerformanceOptions()
SEMI_FILTER = PerformanceOptions(domain_filter="semi")
NULL_SAFE_KEYS = PerformanceOptions(null_safe_keys=True)
ALL_FIXES = PerformanceOptions(domain_filter="semi", null_safe_keys=True)


def day_filter(first: dt.date | None = None, last: dt.date | None = None):
    """Rows of report days in [first, last]; every non-NULL day when no bound is given."""
    day = F.col(C.DAY)
    if first is None and last is None:
        return day.isNotNull()
    if first == last:
        return day == F.lit(first)
    return day.between(F.lit(first), F.lit(last))


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def performance_from_groups(
    bid_groups: DataFrame,
    cpr_groups: DataFrame,
    meta: DataFrame,
    options: PerformanceOptions = DEFAULT,
    active: bool | None = None,
) -> DataFrame:
    """Performance rows from the raw sums of bid and CPR groups: all of them, or the (in)active ones.

    One row per (distinct domain, id, app of the known-domain list, bid group,
    CPR partner or none); ``_copies`` is the number of known-domain rows
    behind it (source feeds). Sums are multiplied by the domain's known-domain
    rows, unless the semi filter is chosen.
    """
    joined = fact_to_fact_join(bid_groups, cpr_groups, options.null_safe_keys)
    if active is not None:
        joined = joined.where(is_active() if active else ~is_active())
    rows = join_domains(joined, domain_attributes(meta))
    if options.domain_filter not in ("inner", "semi"):
        raise ValueError(f"unknown domain filter {options.domain_filter!r}")
    if options.domain_filter == "inner":
        rows = scale_sums(rows, [*C.CPR_SUMS, *C.BID_SUMS], "_meta_rows")
    rows = ratio_metrics(rows)
    return rows.select(
        C.FACT_DOMAIN,
        F.col("domain_id").cast("string").alias("domain_id"),
        F.col("APP_NAME").alias("app_name"),
        C.DAY,
        "IABDistributionChannel",
        "IABMediaSubtype",
        "UserGeoCountry",
        "VideoPlcmt",
        C.DEVICE,
        F.col("PublisherAccountID").cast("string").alias("PublisherAccountID"),
        "IsDirect",
        F.col("Clicks").alias("CPRClicks"),
        *[c for c in C.CPR_SUMS if c != "Clicks"],
        *C.BID_SUMS,
        *C.RATIO_COLUMNS,
        "_copies",
    )


def performance_base(
    tables: Tables,
    first: dt.date | None = None,
    last: dt.date | None = None,
    options: PerformanceOptions = DEFAULT,
    active: bool | None = None,
) -> DataFrame:
    """Performance rows of the days in [first, last] (all non-NULL days by
    default) with sums and ratios: all of them, or the (in)active ones."""
    keep = day_filter(first, last)
    devices = device_lookup(tables.device_type_dim)
    bid_sums = sum_by(name_devices(tables.bid_daily.where(keep), devices), C.BID_KEYS, C.BID_MEASURES)
    cpr_sums = sum_by(name_devices(tables.cpr_daily.where(keep), devices), C.CPR_KEYS, C.CPR_MEASURES)
    # One shuffle by domain serves the distinct, the per-(domain, id, app)
    # count and the per-domain window of the known-domain list.
    meta = distinct_domain_meta(tables.domain_app_dim.repartition("domain_name"))
    return performance_from_groups(bid_sums, cpr_sums, meta, options, active)


def stamped(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The 39 fact columns with both audit stamps set to the run's instant."""
    return df.withColumns({"created_at": F.lit(run_ts), "last_modified_at": F.lit(run_ts)}).select(
        *C.PERFORMANCE_COLUMNS
    )


def performance_rows(
    tables: Tables,
    first: dt.date | None,
    last: dt.date | None,
    run_ts: dt.datetime,
    options: PerformanceOptions = DEFAULT,
) -> DataFrame:
    """The performance fact rows of the days in [first, last] (every day when
    both are None). ReportDay is in every group and join key, so this equals
    the union of single-day runs."""
    return stamped(performance_base(tables, first, last, options, active=True), run_ts)


def performance_date_range(
    spark: SparkSession,
    tables_root: str,
    first: dt.date,
    last: dt.date,
    run_ts: dt.datetime,
    options: PerformanceOptions = DEFAULT,
) -> DataFrame:
    """Fact rows for a range of days in one pass; nothing is written."""
    return performance_rows(Tables(spark, tables_root), first, last, run_ts, options)


def load_daily_performance(
    spark: SparkSession,
    tables_root: str,
    fact_path: str,
    day: dt.date,
    run_ts: dt.datetime,
    options: PerformanceOptions = DEFAULT,
) -> None:
    """Roll up one day and append it to the fact folder (partitioned by day).

    There is no check for an earlier load: running a day twice stores it
    twice. ``reload_performance_days`` is the rerun-safe variant.
    """
    tables = Tables(spark, tables_root)
    require_valid_inputs(tables, FACT_INPUTS)
    append_fact(performance_rows(tables, day, day, run_ts, options), fact_path)


def reload_performance_days(
    spark: SparkSession,
    tables_root: str,
    fact_path: str,
    first: dt.date,
    last: dt.date,
    run_ts: dt.datetime,
    options: PerformanceOptions = DEFAULT,
) -> list[dt.date]:
    """Compute [first, last] in one pass and replace exactly those days'
    partitions, clearing days that came back empty; other days are untouched.
    A rerun, or a restart after a stop, replaces rather than doubles."""
    tables = Tables(spark, tables_root)
    require_valid_inputs(tables, FACT_INPUTS)
    rows = performance_rows(tables, first, last, run_ts, options)
    return replace_report_days(rows, fact_path, days_between(first, last))


def all_days_ratio_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every performance row of every day with its nine ratios, before the
    activity filter."""
    base = performance_base(Tables(spark, tables_root))
    return base.select(*C.PERFORMANCE_KEYS, *C.RATIO_COLUMNS)


def inactive_performance_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows the fact drops: no non-zero ratio and no CPR spend or revenue."""
    base = performance_base(Tables(spark, tables_root), active=False)
    return base.select(*C.PERFORMANCE_KEYS, "CPRClicks", "Fills", "Impressions", "NonZeroBids")


def fact_row_copies(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many copies of each kept fact row the final duplicate removal
    collapses: one per source feed of its (domain, id, app)."""
    base = performance_base(Tables(spark, tables_root), active=True)
    return base.select(*C.PERFORMANCE_KEYS, F.col("_copies").alias("copies"))


def _lookups(tables: Tables):
    return distinct_domain_meta(tables.domain_app_dim), device_lookup(tables.device_type_dim)


def all_days_cpr_rollup(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    meta, devices = _lookups(tables)
    return cpr_rollup(tables.cpr_daily, meta, devices)


def all_days_bid_rollup(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    meta, devices = _lookups(tables)
    return bid_rollup(tables.bid_daily, meta, devices)


def known_domain_meta(spark: SparkSession, tables_root: str) -> DataFrame:
    return distinct_domain_meta(Tables(spark, tables_root).domain_app_dim)


def bid_rows_of_known_domains(spark: SparkSession, tables_root: str) -> DataFrame:
    """Bid rows once per known-domain row of their domain."""
    tables = Tables(spark, tables_root)
    return known_domain_join(tables.bid_daily, distinct_domain_meta(tables.domain_app_dim))


def bid_rows_with_device_names(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    return name_devices(tables.bid_daily, device_lookup(tables.device_type_dim))


def bid_groups_with_domain_attrs(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    meta, devices = _lookups(tables)
    return attach_domain_attrs(bid_rollup(tables.bid_daily, meta, devices), meta)


def bid_groups_with_cpr_slices(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each bid rollup group with its CPR partners (all days)."""
    tables = Tables(spark, tables_root)
    meta, devices = _lookups(tables)
    return fact_to_fact_join(bid_rollup(tables.bid_daily, meta, devices), cpr_rollup(tables.cpr_daily, meta, devices))


def bid_guidance(spark: SparkSession, tables_root: str) -> DataFrame:
    """Bid-group spend per CPR-slice market impression."""
    pairs = ratio_metrics(bid_groups_with_cpr_slices(spark, tables_root), ["Bid_Guidance"])
    return pairs.select(*C.BID_KEYS, *C.SLICE_KEYS, "BidSpendInUSD", "CPRMarketImpressions", "Bid_Guidance")


def cpr_metrics_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """Click-through rate, revenue and cost per impression per CPR group."""
    groups = ratio_metrics(all_days_cpr_rollup(spark, tables_root), CPR_RATIOS)
    return groups.select(
        *C.CPR_KEYS,
        "Clicks",
        "ImpressionsWithClickMacro",
        "CPRMarketImpressions",
        "CPRMarketDemandPartnerSpendInUSD",
        "CPRMarketPublisherRevenueInUSD",
        *CPR_RATIOS,
    )


def bid_metrics_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """Win rates, viewability, view-through rate and mean bid per bid group."""
    groups = ratio_metrics(all_days_bid_rollup(spark, tables_root), BID_RATIOS)
    return groups.select(*C.BID_KEYS, *C.BID_SUMS, *BID_RATIOS)
