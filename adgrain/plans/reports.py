"""Reports over the facts that the performance fact cannot answer by summing.

The fact's bid measures repeat on every CPR slice and its sums are multiplied
by the number of known-domain rows, so its rows cannot simply be added up.
These reports count every fact row once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.lookups import device_lookup, distinct_domain_meta, known_domain_join
from adgrain.operators.metrics import ratio_metrics
from adgrain.operators.rollups import bid_rollup, cpr_rollup, sum_by
from adgrain.plans.performance import performance_base
from adgrain.schemas import PERFORMANCE_SCHEMA
from adgrain.sources.tables import Tables


def duplicate_fact_deliveries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fact rows delivered more than once (identical in every column), per
    fact table and report day: how many distinct rows repeat and how many
    extra copies the rollups count on top of them."""
    tables = Tables(spark, tables_root)

    def repeats(fact: DataFrame, name: str) -> DataFrame:
        copies = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        return copies.groupBy(C.DAY).agg(
            F.count(F.lit(1)).alias("repeated_rows"), F.sum(F.col("_copies") - 1).alias("extra_copies")
        ).select(F.lit(name).alias("fact_table"), C.DAY, "repeated_rows", "extra_copies")

    return repeats(tables.cpr_daily, "cpr_daily").unionByName(repeats(tables.bid_daily, "bid_daily"))


DAILY_TOTALS = [
    ("Impressions", "Impressions"),
    ("Fills", "Fills"),
    ("NonZeroBids", "NonZeroBids"),
    ("NonZeroBidsValueInUSD", "NonZeroBidsValueInUSD"),
    ("SpendInUSD", "BidSpendInUSD"),
]
CPR_TOTALS = [
    ("Clicks", "Clicks"),
    ("ImpressionsWithClickMacro", "ImpressionsWithClickMacro"),
    ("CPRMarketImpressions", "CPRMarketImpressions"),
    ("CPRMarketDemandPartnerSpendInUSD", "CPRMarketDemandPartnerSpendInUSD"),
    ("CPRMarketPublisherRevenueInUSD", "CPRMarketPublisherRevenueInUSD"),
]


def domain_daily_totals(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per known domain and non-NULL report day: bid and CPR totals with every
    fact row counted once, and the ratios of those totals. Days with traffic
    in only one fact have NULL totals for the other."""
    tables = Tables(spark, tables_root)
    meta = distinct_domain_meta(tables.domain_app_dim)

    def totals(fact: DataFrame, measures) -> DataFrame:
        sums = fact.where(F.col(C.DAY).isNotNull()).groupBy(C.FACT_DOMAIN, C.DAY)
        return known_domain_join(sums.agg(*[F.sum(src).alias(out) for src, out in measures]), meta, how="semi")

    both = totals(tables.bid_daily, DAILY_TOTALS).join(
        totals(tables.cpr_daily, CPR_TOTALS), on=[C.FACT_DOMAIN, C.DAY], how="full"
    )
    rated = ratio_metrics(both, ["ClickThroughRate", "RevenuePerImpression", "ox_win_rate", "pub_win_rate", "bid_cpm"])
    return rated.select(
        C.FACT_DOMAIN,
        C.DAY,
        *[out for _, out in DAILY_TOTALS],
        *[out for _, out in CPR_TOTALS],
        "ClickThroughRate",
        "RevenuePerImpression",
        "ox_win_rate",
        "pub_win_rate",
        "bid_cpm",
    )


MONEY = {
    "BidSpendInUSD": ("bid_daily", "SpendInUSD"),
    "CPRMarketDemandPartnerSpendInUSD": ("cpr_daily", "CPRMarketDemandPartnerSpendInUSD"),
    "CPRMarketPublisherRevenueInUSD": ("cpr_daily", "CPRMarketPublisherRevenueInUSD"),
}


def performance_money_reconciliation(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each day's spend and revenue from the source facts to the performance fact.

    Per report day and measure: the sum over all fact rows, over those of
    known domains, over the rollup's groups (where a domain counts once per
    known-domain row) and over the performance fact's rows (where a bid
    group's spend repeats on each of its CPR slices and apps).
    """
    tables = Tables(spark, tables_root)
    meta, devices = distinct_domain_meta(tables.domain_app_dim), device_lookup(tables.device_type_dim)

    def stage(rows: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
        return rows.groupBy(C.DAY).agg(*[F.sum(c).alias(f"{name} {m}") for m, c in columns.items()])

    stages = []
    for table, rolled_up in (("bid_daily", bid_rollup), ("cpr_daily", cpr_rollup)):
        columns = {m: c for m, (t, c) in MONEY.items() if t == table}
        fact = getattr(tables, table).where(F.col(C.DAY).isNotNull())
        by_domain = sum_by(fact, [C.DAY, C.FACT_DOMAIN], [(c, c) for c in columns.values()])
        stages.append(stage(by_domain, "source", columns))
        stages.append(stage(known_domain_join(by_domain, meta, how="semi"), "known", columns))
        stages.append(stage(rolled_up(fact, meta, devices), "rollup", {m: m for m in columns}))
    stages.append(stage(performance_base(tables, active=True), "fact", {m: m for m in MONEY}))
    days = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), stages).groupBy(C.DAY)
    names = ["source", "known", "rollup", "fact"]
    sums = days.agg(*[F.sum(f"{n} {m}").cast("decimal(38,2)").alias(f"{n} {m}") for n in names for m in MONEY])
    amounts = [F.struct(F.lit(m).alias("measure"), *[F.coalesce(f"{n} {m}", F.lit(0).cast("decimal(38,2)")).alias(f"{n}_usd") for n in names]) for m in MONEY]
    return sums.select(C.DAY, F.inline(F.array(*amounts)))


LEVEL_KEYS = {"by_day": C.DAY, "by_channel": "IABDistributionChannel", "by_country": "UserGeoCountry"}


def performance_totals_by_level(spark: SparkSession, tables_root: str) -> DataFrame:
    """Totals of known domains at every level of day, channel and country, from one pass over each fact.

    A level's columns are flagged, and columns it lacks are NULL. ``domains``
    and the ratios are taken over each row's own input, since neither can be
    added up from finer rows.
    """
    tables = Tables(spark, tables_root)
    meta, keys = distinct_domain_meta(tables.domain_app_dim), list(LEVEL_KEYS.values())

    def known(fact: DataFrame, measures) -> DataFrame:
        sums = sum_by(fact.where(F.col(C.DAY).isNotNull()), [*keys, C.FACT_DOMAIN], measures)
        return known_domain_join(sums, meta, how="semi")

    both = known(tables.bid_daily, C.BID_MEASURES).unionByName(known(tables.cpr_daily, C.CPR_MEASURES), allowMissingColumns=True)
    # One row per domain and finest level, so that the eight levels multiply few rows.
    sums = [*C.CPR_SUMS, *C.BID_SUMS]
    finest = sum_by(both, [*keys, C.FACT_DOMAIN], [(c, c) for c in sums])
    kinds = {f.name: "bigint" if f.dataType.typeName() == "long" else "decimal(28,2)" for f in both.schema.fields}
    levels = finest.cube(*keys).agg(
        *[(F.grouping(key) == 0).alias(flag) for flag, key in LEVEL_KEYS.items()],
        F.countDistinct(C.FACT_DOMAIN).alias("domains"),
        *[F.sum(c).cast(kinds[c]).alias(c) for c in sums],
    )
    rated = ratio_metrics(levels).withColumnRenamed("Clicks", "CPRClicks")
    written = [c for c in C.CPR_SUMS if c not in ("Clicks", "CPRExchangeFills")]
    return rated.select(*LEVEL_KEYS, *keys, "domains", "CPRClicks", *written, *C.BID_SUMS, *C.RATIO_COLUMNS)


def fact_load_audit(spark: SparkSession, fact_path: str) -> DataFrame:
    """Per report day of a written fact folder: rows, distinct row keys, keys
    stored more than once, the most copies of one key and the distinct load
    stamps.

    A day loaded once holds each of the eleven identifying columns' values
    once, so ``repeated_keys > 0`` marks a day appended more than once (a
    rerun of the appending load) that should be reloaded with day
    replacement.
    """
    fact = spark.read.schema(PERFORMANCE_SCHEMA).parquet(fact_path)
    per_key = fact.groupBy(*C.PERFORMANCE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = per_key.groupBy(C.DAY).agg(
        F.sum("_copies").alias("fact_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("_copies") > 1, True)).alias("repeated_keys"),
        F.max("_copies").alias("max_copies"),
    )
    stamps = fact.groupBy(C.DAY).agg(F.countDistinct("created_at").alias("load_stamps"))
    return per_day.join(stamps, on=C.DAY, how="left").select(
        C.DAY, "fact_rows", "distinct_keys", "repeated_keys", "max_copies", "load_stamps"
    )


def category_performance_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per report day and content category of the domains: sums of both facts and their nine ratios.

    A fact row counts once in each category of its domain, and under NULL if
    the dimension gives its domain none; categories do not add up to the day.
    """
    tables = Tables(spark, tables_root)
    categories = tables.domain_category_dim.select(F.col(C.DOMAIN).alias("_domain"), C.CATEGORY_ID).dropna().distinct()
    day_domain = [C.DAY, C.FACT_DOMAIN]
    bid = sum_by(tables.bid_daily, day_domain, C.BID_MEASURES)
    cpr = sum_by(tables.cpr_daily, day_domain, C.CPR_MEASURES)
    both = bid.unionByName(cpr, allowMissingColumns=True)
    placed = both.join(categories, both[C.FACT_DOMAIN] == categories["_domain"], "left")
    sums = placed.groupBy(C.DAY, C.CATEGORY_ID).agg(
        F.countDistinct(C.FACT_DOMAIN).alias("domains"),
        *[F.sum(c).cast(both.schema[c].dataType).alias(c) for c in [*C.BID_SUMS, *C.CPR_SUMS]],
    )
    names = tables.category_dim.groupBy(F.col("UID").cast("string").alias("_id")).agg(
        F.min("METACATEGORY_NAME").alias("METACATEGORY_NAME")
    )
    rated = ratio_metrics(sums.join(names, sums[C.CATEGORY_ID] == names["_id"], "left"))
    return rated.select(
        C.DAY,
        C.CATEGORY_ID,
        "METACATEGORY_NAME",
        "domains",
        "Impressions",
        "BidSpendInUSD",
        "CPRMarketImpressions",
        "CPRMarketDemandPartnerSpendInUSD",
        "CPRMarketPublisherRevenueInUSD",
        *C.RATIO_COLUMNS,
    )


# The same sums in DuckDB, row by row, without the ratios.
CATEGORY_SUMS_DAILY = """
WITH given AS (SELECT DISTINCT DOMAIN_NAME d, METACATEGORY_ID c FROM domain_category_dim WHERE METACATEGORY_ID IS NOT NULL),
facts AS (
    SELECT ReportDay, RewrittenPageURLDomain d, Impressions i, SpendInUSD s, NULL m, NULL p, NULL r FROM bid_daily
    UNION ALL
    SELECT ReportDay, RewrittenPageURLDomain, NULL, NULL, CPRMarketImpressions, CPRMarketDemandPartnerSpendInUSD,
        CPRMarketPublisherRevenueInUSD FROM cpr_daily
)
SELECT ReportDay, c, (SELECT min(METACATEGORY_NAME) FROM category_dim k WHERE CAST(k.UID AS VARCHAR) = c),
    count(DISTINCT facts.d), CAST(sum(i) AS BIGINT), sum(s), CAST(sum(m) AS BIGINT), sum(p), sum(r)
FROM facts LEFT JOIN given ON facts.d = given.d GROUP BY ReportDay, c
"""
