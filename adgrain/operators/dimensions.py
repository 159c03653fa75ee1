"""Staging operators of the dimension refresh: split, enrich, attach ids."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.functions import split_list, trim_whitespace
from adgrain.operators.lookups import broadcast_if_small

NewUid = Callable[[], Column]


def random_uid() -> Column:
    """A new random UUID per row, in 8-4-4-4-12 lower-case hex form."""
    return F.uuid()


def explode_categories(
    feed: DataFrame, list_col: str = C.CATEGORY_LIST, out_col: str = C.CATEGORY_ID, delimiter: str = ","
) -> DataFrame:
    """One row per token of each feed row's category list, all feed columns kept.

    A NULL list is read as ``''``; every delimiter splits, so empty tokens stay
    and a row with n delimiters gives n + 1 rows. Each token is stripped of
    leading and trailing Unicode whitespace; inner characters, case and leading
    zeros are kept, and the token is never NULL.
    """
    token = "_token"
    exploded = feed.select("*", F.explode(split_list(list_col, delimiter)).alias(token))
    return exploded.withColumn(out_col, trim_whitespace(token)).drop(token)


def category_lookup(tokens: DataFrame, category_dim: DataFrame, token_col: str = C.CATEGORY_ID) -> DataFrame:
    """Attach name, description and code of every category whose id, written as
    decimal text, equals the token exactly ('07' matches nothing, a NULL id
    never matches, an id listed twice gives two rows). Unknown tokens keep
    NULL attributes."""
    categories = broadcast_if_small(
        category_dim.select(F.col("UID").cast("string").alias("_category_text"), *C.CATEGORY_ATTRS).where(
            F.col("_category_text").isNotNull()
        ),
        source=category_dim,
    )
    joined = tokens.join(categories, tokens[token_col] == categories["_category_text"], "left")
    return joined.drop("_category_text")


def distinct_domain_uids(snapshot: DataFrame) -> DataFrame:
    """Distinct (DOMAIN_NAME, uid) pairs of the snapshot, NULL uids left out."""
    return snapshot.where(F.col("uid").isNotNull()).select(C.DOMAIN, "uid").distinct()


def stable_surrogate_key(
    rows: DataFrame,
    snapshot: DataFrame,
    new_uid: NewUid = random_uid,
    scope: str = "row",
    row_uid_col: str | None = None,
) -> DataFrame:
    """Add ``UID`` and ``reused`` to staged rows.

    ``scope='row'`` (the refresh's default): a row gets one output row per
    distinct id the snapshot holds for its exact domain, else one new id.

    ``scope='domain'``: a row reuses the smallest existing id of its domain,
    else the id in ``row_uid_col`` (minted once per feed row before splitting),
    so each row stays one row.
    """
    if scope == "row":
        known = distinct_domain_uids(snapshot).withColumnRenamed("uid", "_known_uid")
        joined = rows.join(known, on=C.DOMAIN, how="left")
        fallback = new_uid()
    elif scope == "domain":
        known = (
            snapshot.where(F.col("uid").isNotNull())
            .groupBy(C.DOMAIN)
            .agg(F.min("uid").alias("_known_uid"))
        )
        joined = rows.join(known, on=C.DOMAIN, how="left")
        fallback = F.col(row_uid_col) if row_uid_col else new_uid()
    else:
        raise ValueError(f"unknown uid scope {scope!r}")
    return (
        joined.withColumn("reused", F.col("_known_uid").isNotNull())
        .withColumn("UID", F.coalesce(F.col("_known_uid"), fallback))
        .drop("_known_uid")
    )


def stage_dimension(
    feed: DataFrame,
    category_dim: DataFrame,
    snapshot: DataFrame,
    run_ts: dt.datetime | None,
    new_uid: NewUid = random_uid,
    uid_scope: str = "row",
    clean_source: bool = False,
) -> DataFrame:
    """The merge source: one row per feed row, trimmed token and surrogate id.

    ``clean_source`` drops feed rows without a domain and collapses staged rows
    equal in all nine value columns before ids are attached.
    """
    if clean_source:
        feed = feed.where(F.col(C.DOMAIN).isNotNull())
    row_uid = None
    if uid_scope == "domain":
        row_uid = "_row_uid"
        feed = feed.withColumn(row_uid, new_uid())
    tokens = explode_categories(feed)
    enriched = category_lookup(tokens, category_dim)
    values = [C.DOMAIN, C.CATEGORY_ID, *C.TRACKED]
    if clean_source:
        if row_uid:
            enriched = enriched.groupBy(*values).agg(F.min(row_uid).alias(row_uid))
        else:
            enriched = enriched.select(*values).distinct()
    else:
        enriched = enriched.select(*values, *([row_uid] if row_uid else []))
    with_ids = stable_surrogate_key(enriched, snapshot, new_uid, uid_scope, row_uid)
    return with_ids.select(*values, F.lit(run_ts).cast("timestamp").alias("update_time"), "UID")
