"""The type-1 upsert of the dimension snapshot, without MERGE.

The staged source is first summarised to one row per key: the number of
staged partners and, per tracked column, the smallest, largest and non-NULL
count of the partners' values. "Some partner differs from this snapshot row in
column c" follows from those three values alone, so the snapshot joins one row
per key, every snapshot row appears exactly once, and no (snapshot row, staged
row) pairs are ever formed, however many staged rows share a key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.functions import differs

MATCHES = "_staged_matches"
CHANGED = "_changed"
AMBIGUOUS = "ambiguous dimension update"


class AmbiguousUpdateError(RuntimeError):
    """A snapshot row that must be updated has several staged partners."""


def is_ambiguous_update(exc: BaseException) -> bool:
    """Whether a failed Spark action stopped at the ambiguous-update check."""
    return AMBIGUOUS in str(exc)


def _lo(c: str) -> str:
    return f"_lo_{c}"


def _hi(c: str) -> str:
    return f"_hi_{c}"


def _n(c: str) -> str:
    return f"_n_{c}"


def summarize_staged(staged: DataFrame, keys=C.DIM_KEYS, tracked=C.TRACKED) -> DataFrame:
    """One row per non-NULL key: partner count and per-column min, max, count."""
    aggs = [F.count(F.lit(1)).alias(MATCHES)]
    for c in tracked:
        aggs += [F.min(c).alias(_lo(c)), F.max(c).alias(_hi(c)), F.count(c).alias(_n(c))]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # Keys seldom repeat within a task, so rows are sorted and summarised once, after the shuffle.
    return staged.where(has_key).repartition(*keys).groupBy(*keys).agg(*aggs)


def match_snapshot(snapshot: DataFrame, staged: DataFrame, keys=C.DIM_KEYS, tracked=C.TRACKED) -> DataFrame:
    """Each snapshot row once, with the summary of its staged partners (equal
    keys, NULL equal to nothing); the summary is NULL without partners."""
    return snapshot.join(summarize_staged(staged, keys, tracked), on=list(keys), how="left")


def column_changed(c: str, null_safe: bool = False) -> Column:
    """Whether some partner differs from the snapshot row in column ``c``.

    Default: both values non-NULL and unequal. ``null_safe``: also when exactly
    one side is NULL.
    """
    value, lo, hi, n, m = F.col(c), F.col(_lo(c)), F.col(_hi(c)), F.col(_n(c)), F.col(MATCHES)
    # A non-NULL partner value other than the row's (non-NULL) value exists
    # exactly when the smallest or the largest such value differs from it.
    other_value = F.coalesce((lo != value) | (hi != value), F.lit(False))
    if not null_safe:
        return other_value
    return (
        F.when(m.isNull(), F.lit(False))
        .when(value.isNull(), n > 0)
        .otherwise(other_value | (n < m))
    )


def flag_changes(matched: DataFrame, tracked=C.TRACKED, null_safe: bool = False) -> DataFrame:
    changed = reduce(or_, [column_changed(c, null_safe) for c in tracked])
    return matched.withColumn(CHANGED, changed)


def fail_on_ambiguous_update(flagged: DataFrame) -> DataFrame:
    """Raise when a row that must be updated has several staged partners.

    The check sits in a filter so that no action can prune it away.
    """
    ambiguous = F.col(CHANGED) & (F.col(MATCHES) > 1)
    message = F.concat(
        F.lit(f"{AMBIGUOUS}: key ("),
        F.coalesce(F.col(C.DOMAIN), F.lit("NULL")),
        F.lit(", "),
        F.coalesce(F.col(C.CATEGORY_ID), F.lit("NULL")),
        F.lit(") has "),
        F.col(MATCHES).cast("string"),
        F.lit(" staged matches"),
    )
    return flagged.where(F.when(ambiguous, F.raise_error(message)).otherwise(F.lit(True)))


def _snapshot_columns(snapshot: DataFrame) -> list[str]:
    extra = [c for c in snapshot.columns if c not in C.DIMENSION_COLUMNS]
    return [*C.DIMENSION_COLUMNS, *extra]


def apply_updates(flagged: DataFrame, snapshot_cols: list[str], run_ts: dt.datetime, tracked=C.TRACKED) -> DataFrame:
    """Snapshot rows after the update. A changed row takes all tracked values
    of its single partner, NULLs included, and ``last_modified_at = run_ts``;
    ``uid`` and ``created_at`` stay."""
    out = []
    for c in snapshot_cols:
        if c in tracked:
            out.append(F.when(F.col(CHANGED), F.col(_lo(c))).otherwise(F.col(c)).alias(c))
        elif c == "last_modified_at":
            out.append(F.when(F.col(CHANGED), F.lit(run_ts)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return flagged.select(*out)


def changed_rows(snapshot: DataFrame, staged: DataFrame, null_safe: bool = False) -> DataFrame:
    """Snapshot rows with their partner summary and the change flag."""
    return flag_changes(match_snapshot(snapshot, staged), null_safe=null_safe)


def merge_update_changed(snapshot: DataFrame, staged: DataFrame, run_ts: dt.datetime, null_safe: bool = False) -> DataFrame:
    """The rows a refresh updates, as they are after the update; fails when an
    updated row has several staged partners."""
    flagged = fail_on_ambiguous_update(changed_rows(snapshot, staged, null_safe))
    return apply_updates(flagged.where(F.col(CHANGED)), _snapshot_columns(snapshot), run_ts)


def merge_keep_rest(snapshot: DataFrame, staged: DataFrame, null_safe: bool = False) -> DataFrame:
    """The snapshot rows a refresh leaves untouched: no partner, or no change."""
    flagged = changed_rows(snapshot, staged, null_safe)
    return flagged.where(~F.col(CHANGED)).select(*_snapshot_columns(snapshot))


def merge_insert_new(snapshot: DataFrame, staged: DataFrame, keys=C.DIM_KEYS) -> DataFrame:
    """Staged rows whose key is not in the snapshot, copies kept, stamped with
    the staged ``update_time``."""
    new = staged.join(snapshot.select(*keys), on=list(keys), how="left_anti")
    return new.select(
        C.DOMAIN,
        C.CATEGORY_ID,
        *C.TRACKED,
        F.col("update_time").alias("created_at"),
        F.col("update_time").alias("last_modified_at"),
        F.col("UID").alias("uid"),
    )


def merge_upsert(snapshot: DataFrame, staged: DataFrame, run_ts: dt.datetime, null_safe: bool = False) -> DataFrame:
    """The next snapshot: every snapshot row once (updated or not, nothing is
    deleted) plus every unmatched staged row. Fails as ``merge_update_changed``."""
    cols = _snapshot_columns(snapshot)
    flagged = fail_on_ambiguous_update(changed_rows(snapshot, staged, null_safe))
    kept = apply_updates(flagged, cols, run_ts)
    inserted = merge_insert_new(snapshot, staged)
    return kept.unionByName(inserted, allowMissingColumns=True).select(*cols)


def merge_match_pairs(snapshot: DataFrame, staged: DataFrame, tracked=C.TRACKED) -> DataFrame:
    """Every (snapshot row, staged row) pair with equal keys and whether the pair
    is a change (some tracked column non-NULL on both sides and different)."""
    s = staged.select(*[F.col(k).alias(f"_s_{k}") for k in C.DIM_KEYS], *[F.col(c).alias(f"_s_{c}") for c in tracked])
    on = (snapshot[C.DOMAIN] == s[f"_s_{C.DOMAIN}"]) & (snapshot[C.CATEGORY_ID] == s[f"_s_{C.CATEGORY_ID}"])
    pairs = snapshot.join(s, on, "inner")
    changed = reduce(or_, [differs(F.col(c), F.col(f"_s_{c}")) for c in tracked])
    return pairs.select(C.DOMAIN, C.CATEGORY_ID, F.col("uid").alias("snapshot_uid"), changed.alias("changed"))


def column_list(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    return F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]), lambda x: x.isNotNull())
