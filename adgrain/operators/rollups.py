"""Rollups of the two daily facts and the joins that build the performance fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.lookups import domain_multiplicity, name_devices

#: Tasks that the groups of one domain are spread over in joins by domain.
DOMAIN_SLOTS = 8


def sum_by(fact: DataFrame, keys: list[str], measures: list[tuple[str, str]]) -> DataFrame:
    """Sum each measure by ``keys``; NULL is a group value and a sum of only
    NULLs is NULL. Spark sums partially before the shuffle, so a hot key costs
    one row per task, not one row per input row."""
    return fact.groupBy(*keys).agg(*[F.sum(src).alias(out) for src, out in measures])


def scale_sums(df: DataFrame, sums: list[str], factor: str) -> DataFrame:
    """Multiply sums by an integer factor column, keeping each sum's type.

    Exact for integers and decimals, so summing n copies of every row equals
    n times the sum of the rows.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.withColumns({c: F.expr(f"CAST(`{c}` * `{factor}` AS {types[c]})") for c in sums})


def join_domains(groups: DataFrame, domains: DataFrame) -> DataFrame:
    """Each group with every row of ``domains`` for its domain.

    A domain's groups are spread over several slots by their other keys, and
    the domain rows stand in each slot, so a domain that holds a large share
    of the groups is joined by several tasks. Both sides are shuffled: the
    planner judges the domains by the size of their compressed files and would
    send far larger lists, once per slot, through the driver to every executor.
    """
    slot = F.pmod(F.xxhash64(*C.BID_KEYS[1:]), F.lit(DOMAIN_SLOTS)).cast("int")
    spread = domains.withColumn("_domain_slot", F.explode(F.sequence(F.lit(0), F.lit(DOMAIN_SLOTS - 1))))
    placed = groups.withColumn("_slot", slot)
    on = (placed[C.FACT_DOMAIN] == spread["domain_name"]) & (placed["_slot"] == spread["_domain_slot"])
    return placed.join(spread.hint("merge"), on, "inner").drop("_slot", "_domain_slot")


def rollup(
    fact: DataFrame,
    meta: DataFrame,
    devices: DataFrame,
    keys: list[str],
    measures: list[tuple[str, str]],
    domain_filter: str = "inner",
) -> DataFrame:
    """Sums of a fact by ``keys`` for known domains, the device named.

    The result equals joining every fact row to each known-domain row of its
    domain before summing (``domain_filter='inner'``; a domain with n rows gets
    n times its sums) or keeping it once (``'semi'``). ``devices`` is a
    ``device_lookup``. Rows are summed first
    and joined to one row per domain afterwards, so the large fact is never
    repeated or shuffled by domain.
    """
    sums = sum_by(name_devices(fact, devices), keys, measures)
    known = join_domains(sums, domain_multiplicity(meta)).drop("domain_name")
    outs = [out for _, out in measures]
    if domain_filter == "inner":
        known = scale_sums(known, outs, "_meta_rows")
    elif domain_filter != "semi":
        raise ValueError(f"unknown domain filter {domain_filter!r}")
    return known.select(*keys, *outs)


def cpr_rollup(cpr: DataFrame, meta: DataFrame, devices: DataFrame, domain_filter: str = "inner") -> DataFrame:
    """CPR sums by the nine CPR keys for known domains."""
    return rollup(cpr, meta, devices, C.CPR_KEYS, C.CPR_MEASURES, domain_filter)


def bid_rollup(bid: DataFrame, meta: DataFrame, devices: DataFrame, domain_filter: str = "inner") -> DataFrame:
    """Bid sums by the seven bid keys for known domains, ``SpendInUSD`` as ``BidSpendInUSD``."""
    return rollup(bid, meta, devices, C.BID_KEYS, C.BID_MEASURES, domain_filter)


def attach_domain_attrs(bid_groups: DataFrame, meta: DataFrame) -> DataFrame:
    """Each bid group once per known-domain row of its domain, with the domain
    id (as text), app name and source feed."""
    m = meta.select(
        "domain_name",
        F.col("domain_id").cast("string").alias("domain_id"),
        F.col("APP_NAME").alias("app_name"),
        "SourceTable",
    )
    joined = join_domains(bid_groups, m)
    keys = [F.col(k).cast("string").alias(k) if k == "PublisherAccountID" else F.col(k) for k in C.BID_KEYS[1:]]
    return joined.select(C.FACT_DOMAIN, "domain_id", "app_name", "SourceTable", *keys, *C.BID_SUMS)


def fact_to_fact_join(bid_groups: DataFrame, cpr_groups: DataFrame, null_safe: bool = False) -> DataFrame:
    """Each bid group with every CPR group equal on the seven shared keys, or
    once with NULL CPR columns. NULL equals nothing unless ``null_safe``."""
    cpr = cpr_groups.select(*C.BID_KEYS, *C.SLICE_KEYS, *C.CPR_SUMS).withColumnsRenamed(
        {k: f"_c_{k}" for k in C.BID_KEYS}
    )
    equal = "<=>" if null_safe else "="
    on = F.expr(" AND ".join(f"`{k}` {equal} `_c_{k}`" for k in C.BID_KEYS))
    joined = bid_groups.join(cpr, on, "left")
    return joined.select(*C.BID_KEYS, *C.SLICE_KEYS, *C.CPR_SUMS, *C.BID_SUMS)


def domain_attributes(meta: DataFrame) -> DataFrame:
    """One row per (domain, domain id, app name) of the known-domain list with
    ``_copies`` (its known-domain rows, i.e. source feeds) and ``_meta_rows``
    (all known-domain rows of the domain)."""
    per_attrs = (
        meta.where(F.col("domain_name").isNotNull())
        .groupBy("domain_name", "domain_id", "APP_NAME")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return per_attrs.withColumn("_meta_rows", F.sum("_copies").over(Window.partitionBy("domain_name")))
