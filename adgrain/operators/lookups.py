"""Small-lookup handling and the known-domain and device lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain import columns as C

# Lookups up to this size are broadcast to every task; above it the join is
# left to the planner (a shuffle join, or a broadcast that adaptive execution
# picks from the sizes it measures at run time).
LOOKUP_MAX_BYTES = 32_000_000
VALUE_BYTES = 16


def broadcast_if_small(df: DataFrame, max_bytes: int = LOOKUP_MAX_BYTES, source: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it takes at most ``max_bytes``.

    ``source`` is a table that ``df`` cannot outgrow (``df`` filters, projects
    or deduplicates it); measuring the source is a plain scan. The check reads
    no more rows than could fit, so it stays cheap when the lookup is
    unexpectedly large.
    """
    table = source if source is not None else df
    row = VALUE_BYTES * len(table.columns)
    text = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "string"]
    sizes = table.limit(max_bytes // row + 1).select(sum(text, F.lit(row)).alias("size"))
    return F.broadcast(df) if (sizes.agg(F.sum("size")).first()[0] or 0) <= max_bytes else df


def distinct_domain_meta(domain_app_dim: DataFrame) -> DataFrame:
    """The known-domain list: distinct (domain_name, domain_id, APP_NAME, SourceTable)."""
    return domain_app_dim.select(
        "domain_name", F.col("id").alias("domain_id"), "APP_NAME", "SourceTable"
    ).distinct()


def distinct_device_types(device_type_dim: DataFrame) -> DataFrame:
    """Distinct (id, type_name) pairs of the device lookup."""
    return device_type_dim.select("id", "type_name").distinct()


def device_lookup(device_type_dim: DataFrame) -> DataFrame:
    """The distinct (id, type_name) pairs as a join side, broadcast when the
    lookup is small enough."""
    pairs = distinct_device_types(device_type_dim).select(
        F.col("id").alias("_device_id"), F.col("type_name").alias("_device_name")
    )
    return broadcast_if_small(pairs, source=device_type_dim)


def name_devices(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the device id by its type name, once per distinct name, using a
    ``device_lookup``.

    Unknown and NULL ids get a NULL name, an id with two names gives two rows,
    and ids sharing a name become one value.
    """
    named = fact.join(lookup, fact[C.DEVICE] == lookup["_device_id"], "left")
    return named.withColumn(C.DEVICE, F.col("_device_name")).drop("_device_id", "_device_name")


def known_domain_join(fact: DataFrame, meta: DataFrame, how: str = "inner") -> DataFrame:
    """Keep fact rows whose domain is a known domain (exact text).

    ``how='inner'`` repeats a row once per known-domain row of its domain, as
    the performance fact does; ``how='semi'`` keeps it once.
    """
    known = meta.select(F.col("domain_name").alias("_known_domain"))
    condition = fact[C.FACT_DOMAIN] == known["_known_domain"]
    if how == "semi":
        return fact.join(known, condition, "left_semi")
    if how != "inner":
        raise ValueError(f"unknown domain filter {how!r}")
    return fact.join(known, condition, "inner").drop("_known_domain")


def domain_multiplicity(meta: DataFrame) -> DataFrame:
    """Known-domain rows per domain: the factor by which the fact's inner
    known-domain join multiplies that domain's sums."""
    return (
        meta.where(F.col("domain_name").isNotNull())
        .groupBy("domain_name")
        .agg(F.count(F.lit(1)).alias("_meta_rows"))
    )
