"""The known-domain list: adding the feed's new domains to it, and finding unknown spellings of known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.functions import trim_whitespace
from adgrain.sources.tables import Tables, require_valid_inputs


def new_known_domains(known: DataFrame, feed: DataFrame) -> DataFrame:
    """A known-domain row for each feed domain that the list lacks, compared as exact text.

    Ids go on above the greatest one in use. They are unique but not gapless,
    so that no single task has to hand them out.
    """
    names = feed.select(F.col(C.DOMAIN).alias("domain_name")).dropna().distinct()
    missing = names.join(known.select("domain_name"), "domain_name", "left_anti")
    above = max(known.agg(F.max("id")).first()[0] or 0, 0)
    id_ = (F.monotonically_increasing_id() + F.lit(above + 1)).alias("id")
    none = F.lit(None).cast("string")
    return missing.select("domain_name", id_, none.alias("APP_NAME"), none.alias("SourceTable"))


def refresh_known_domains(spark: SparkSession, tables_root: str, out_path: str) -> DataFrame:
    """Write the known-domain list with the feed's new domains to the new folder ``out_path`` and read it back.

    Rows already there stay as they are. A run on its own output with the
    same feed adds nothing.
    """
    tables = Tables(spark, tables_root)
    require_valid_inputs(tables, ["domain_source", "domain_app_dim"])
    known = tables.domain_app_dim
    known.unionByName(new_known_domains(known, tables.domain_source)).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(known.schema).parquet(out_path)


def _spelling(domain: str):
    """A domain in lower case, without white space around it and without a leading ``www.``."""
    return F.regexp_replace(trim_whitespace(F.lower(domain)), r"^www\.", "")


def _variants(names: DataFrame) -> DataFrame:
    """Each spelling as it is and with each single character left out."""
    shorter = "transform(filter(sequence(0, length(spelling)), i -> i > 0), i -> concat(left(spelling, i - 1), substring(spelling, i + 1)))"
    return names.withColumn("variant", F.explode(F.array_distinct(F.expr(f"array_append({shorter}, spelling)"))))


def lookalike_domains(spark: SparkSession, tables_root: str) -> DataFrame:
    """Unknown domains of the facts whose spelling is at most one character away from a known domain's.

    Two texts at most one edit apart have a variant in common once each is
    also written with any one character left out. Joining these variants finds
    all such pairs without comparing every unknown domain with every known one.
    """
    tables = Tables(spark, tables_root)
    known = tables.domain_app_dim.select(F.col("domain_name").alias("known_domain")).dropna().distinct()

    def traffic(fact: DataFrame, rows: str, money: str, out: str) -> DataFrame:
        return fact.groupBy(F.col(C.FACT_DOMAIN).alias("unknown_domain")).agg(F.count(F.lit(1)).alias(rows), F.sum(money).alias(out))

    bid = traffic(tables.bid_daily, "bid_rows", "SpendInUSD", "BidSpendInUSD")
    cpr = traffic(tables.cpr_daily, "cpr_rows", "CPRMarketPublisherRevenueInUSD", "CPRMarketPublisherRevenueInUSD")
    sums = {"bid_rows": "bigint", "cpr_rows": "bigint", "BidSpendInUSD": "decimal(28,2)", "CPRMarketPublisherRevenueInUSD": "decimal(28,2)"}
    seen = bid.unionByName(cpr, allowMissingColumns=True).where("unknown_domain IS NOT NULL").groupBy("unknown_domain")
    seen = seen.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in sums.items()])
    unknown = seen.join(known, seen["unknown_domain"] == known["known_domain"], "left_anti")
    ours = _variants(unknown.select("unknown_domain", _spelling("unknown_domain").alias("spelling"))).withColumnRenamed("spelling", "one")
    theirs = _variants(known.select("known_domain", _spelling("known_domain").alias("spelling"))).withColumnRenamed("spelling", "two")
    distance = F.levenshtein("one", "two").alias("distance")
    pairs = ours.join(theirs, "variant").select("unknown_domain", "known_domain", distance).where("distance <= 1").distinct()
    return pairs.join(unknown, "unknown_domain").select("unknown_domain", "known_domain", "distance", *sums)
