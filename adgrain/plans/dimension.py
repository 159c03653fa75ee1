"""The domain/category dimension refresh and the queries around it.

A refresh stages the feed (split category lists, trimmed tokens, category
attributes, surrogate ids), upserts it into the previous snapshot and writes
the next snapshot as a new version. Defaults reproduce the established
refresh; ``RefreshOptions`` switches on its three corrections.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adgrain import columns as C
from adgrain.operators.dimensions import (
    NewUid,
    category_lookup,
    distinct_domain_uids,
    explode_categories,
    random_uid,
    stable_surrogate_key,
    stage_dimension,
)
from adgrain.operators.merge import (
    AmbiguousUpdateError,
    is_ambiguous_update,
    merge_insert_new,
    merge_keep_rest,
    merge_match_pairs,
    merge_update_changed,
    merge_upsert,
)
from adgrain.schemas import DIMENSION_SCHEMA, input_schema
from adgrain.sources.snapshots import SnapshotStore
from adgrain.sources.tables import Tables, require_columns, require_valid_inputs

@dataclass(frozen=True)
class RefreshOptions:
    """``uid_scope='domain'``: one surrogate id per domain (reuse the smallest,
    or mint one per feed row before splitting). ``null_safe_changes``: NULL
    versus a value counts as a change. ``clean_source``: drop feed rows without
    a domain and collapse identical staged rows."""

    uid_scope: str = "row"
    null_safe_changes: bool = False
    clean_source: bool = False


DEFAULT = RefreshOptions()
DOMAIN_UID = RefreshOptions(uid_scope="domain")
NULL_SAFE = RefreshOptions(null_safe_changes=True)
CLEAN_SOURCE = RefreshOptions(clean_source=True)
ALL_FIXES = RefreshOptions(uid_scope="domain", null_safe_changes=True, clean_source=True)


def stage(
    tables: Tables,
    snapshot: DataFrame,
    run_ts: dt.datetime | None = None,
    options: RefreshOptions = DEFAULT,
    new_uid: NewUid = random_uid,
) -> DataFrame:
    """The staged merge source of a refresh."""
    return stage_dimension(
        tables.domain_source,
        tables.category_dim,
        snapshot,
        run_ts,
        new_uid,
        options.uid_scope,
        options.clean_source,
    )


def next_snapshot(
    tables: Tables,
    snapshot: DataFrame,
    run_ts: dt.datetime,
    options: RefreshOptions = DEFAULT,
    new_uid: NewUid = random_uid,
) -> DataFrame:
    """The dimension after one refresh of ``snapshot``, as one plan.

    The plan reads the staged rows twice (partner summary and inserts), so
    what has to keep its minted ids is written by ``refresh_dimension``.
    """
    return merge_upsert(snapshot, stage(tables, snapshot, run_ts, options, new_uid), run_ts, options.null_safe_changes)


def refresh_dimension(
    spark: SparkSession,
    tables_root: str,
    store_root: str,
    run_ts: dt.datetime,
    options: RefreshOptions = DEFAULT,
    first_snapshot: str | None = None,
    new_uid: NewUid = random_uid,
) -> str:
    """Run one refresh and commit the next snapshot; returns its folder.

    The previous snapshot is the store's current one; before the store's first
    commit it is the table at ``first_snapshot``, or empty (initial load). Its
    further columns are carried along, NULL in new rows.

    The staged rows are written to the store first and removed after the
    commit, so that their minted ids stay the same when an executor is lost.
    A failure leaves the current snapshot as it was; an ambiguous update
    raises ``AmbiguousUpdateError``.
    """
    tables = Tables(spark, tables_root)
    require_valid_inputs(tables, ["domain_source", "category_dim"])
    store = SnapshotStore(spark, store_root, DIMENSION_SCHEMA)
    previous = store.read(spark.read.parquet(first_snapshot) if first_snapshot else None)
    return _write_next(tables, previous, store, run_ts, options, new_uid)


def _write_next(tables: Tables, previous: DataFrame, store: SnapshotStore, run_ts: dt.datetime, options: RefreshOptions, new_uid: NewUid) -> str:
    staged, folder = store.stage(stage(tables, previous, run_ts, options, new_uid))
    try:
        return store.write(merge_upsert(previous, staged, run_ts, options.null_safe_changes), run_ts)
    except Exception as exc:
        if is_ambiguous_update(exc):
            raise AmbiguousUpdateError(str(exc).splitlines()[0]) from exc
        raise
    finally:
        store.drop_staged(folder)


def refresh_named_table(
    spark: SparkSession,
    target: str,
    feed: str,
    categories: str,
    store_root: str,
    run_ts: dt.datetime,
    options: RefreshOptions = DEFAULT,
    new_uid: NewUid = random_uid,
) -> str:
    """Refresh the dimension in the catalog's Parquet table ``target``; returns its new folder.

    ``feed`` and ``categories`` are catalog tables too. The next rows are
    written under ``store_root`` and the table is then pointed at them in one
    catalog change, so its name shows the old rows or the new ones. Columns
    that the refresh does not know are carried along, NULL in new rows.
    """
    tables = Tables(spark, store_root)
    for name, table in (("domain_source", feed), ("category_dim", categories)):
        rows = spark.table(table)
        require_columns(rows.schema, input_schema(name), table)
        setattr(tables, name, rows)
    previous = spark.table(target)
    require_columns(previous.schema, DIMENSION_SCHEMA, target)
    path = _write_next(tables, previous, SnapshotStore(spark, store_root, DIMENSION_SCHEMA), run_ts, options, new_uid)
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
    spark.catalog.refreshTable(target)
    return path


def staged_rows(spark: SparkSession, tables_root: str, run_ts: dt.datetime) -> DataFrame:
    tables = Tables(spark, tables_root)
    return stage(tables, tables.domain_category_dim, run_ts)


def feed_tokens(spark: SparkSession, tables_root: str) -> DataFrame:
    return explode_categories(Tables(spark, tables_root).domain_source)


def feed_token_categories(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    tokens = category_lookup(explode_categories(tables.domain_source), tables.category_dim)
    return tokens.select(C.DOMAIN, C.CATEGORY_ID, *C.CATEGORY_ATTRS)


def feed_token_uids(spark: SparkSession, tables_root: str) -> DataFrame:
    tables = Tables(spark, tables_root)
    tokens = explode_categories(tables.domain_source).select(C.DOMAIN, C.CATEGORY_ID)
    return stable_surrogate_key(tokens, tables.domain_category_dim).select(C.DOMAIN, C.CATEGORY_ID, "UID", "reused")


def snapshot_domain_uids(spark: SparkSession, tables_root: str) -> DataFrame:
    return distinct_domain_uids(Tables(spark, tables_root).domain_category_dim)


def _snapshot_and_staged(spark: SparkSession, tables_root: str, run_ts: dt.datetime | None = None):
    tables = Tables(spark, tables_root)
    snapshot = tables.domain_category_dim
    return snapshot, stage(tables, snapshot, run_ts)


def snapshot_match_pairs(spark: SparkSession, tables_root: str) -> DataFrame:
    snapshot, staged = _snapshot_and_staged(spark, tables_root)
    return merge_match_pairs(snapshot, staged)


def rows_updated(spark: SparkSession, tables_root: str, run_ts: dt.datetime) -> DataFrame:
    snapshot, staged = _snapshot_and_staged(spark, tables_root, run_ts)
    return merge_update_changed(snapshot, staged, run_ts)


def rows_inserted(spark: SparkSession, tables_root: str, run_ts: dt.datetime) -> DataFrame:
    snapshot, staged = _snapshot_and_staged(spark, tables_root, run_ts)
    return merge_insert_new(snapshot, staged)


def rows_untouched(spark: SparkSession, tables_root: str) -> DataFrame:
    snapshot, staged = _snapshot_and_staged(spark, tables_root)
    return merge_keep_rest(snapshot, staged)
