"""Repairs a dimension snapshot in which ids and keys have piled up.

Refreshes that mint an id per category row leave domains with several ids, and
repeated feed rows leave several rows for one key. Later refreshes then fail
or insert a category once per id. A repair leaves one row per key and one id
per domain.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.dimensions import NewUid, random_uid
from adgrain.schemas import DIMENSION_SCHEMA
from adgrain.sources.shared import new_folder, staged
from adgrain.sources.snapshots import SnapshotStore
from adgrain.sources.tables import require_columns

KEYED = f"{C.DOMAIN} IS NOT NULL AND {C.CATEGORY_ID} IS NOT NULL"


def latest_rows(snapshot: DataFrame) -> DataFrame:
    """One row per (domain, category): the one modified last, NULL being earliest; ties go to the greatest values."""
    rest = [c for c in snapshot.columns if c not in (C.DOMAIN, C.CATEGORY_ID, "last_modified_at")]
    latest = F.max(F.struct("last_modified_at", *rest)).alias("latest")
    kept = snapshot.where(KEYED).groupBy(C.DOMAIN, C.CATEGORY_ID).agg(latest)
    return kept.select(C.DOMAIN, C.CATEGORY_ID, "latest.*").select(*snapshot.columns)


def domain_ids(snapshot: DataFrame, new_uid: NewUid = random_uid) -> DataFrame:
    """(DOMAIN_NAME, uid): each domain's smallest id, or a new one if it has none."""
    ids = snapshot.where(F.col(C.DOMAIN).isNotNull()).groupBy(C.DOMAIN).agg(F.min("uid").alias("uid"))
    return ids.withColumn("uid", F.coalesce("uid", new_uid()))


class Repaired(NamedTuple):
    """Folders of the repaired snapshot and of the rows set aside."""

    snapshot: str
    set_aside: str


def repair_dimension(
    spark: SparkSession,
    snapshot: DataFrame,
    store_root: str,
    run_ts: dt.datetime,
    new_uid: NewUid = random_uid,
) -> Repaired:
    """Commit ``snapshot`` with one row per key and one id per domain as the store's next version.

    Of several rows with one key the latest stays, with all its columns but
    the id. Ids are chosen among all rows of a domain. Rows without a domain
    or category, which no refresh can match, are written to a folder of their
    own under the store. The input is never written to. Repairing the result
    again changes nothing.
    """
    require_columns(snapshot.schema, DIMENSION_SCHEMA, "snapshot")
    set_aside = f"{store_root.rstrip('/')}/set_aside/{new_folder(spark, 'rows').rsplit('/', 1)[1]}"
    snapshot.where(f"NOT ({KEYED})").write.mode("errorifexists").parquet(set_aside)
    # Written once, so that every row of a domain gets the same new id.
    ids = staged(domain_ids(snapshot, new_uid), "ids")
    repaired = latest_rows(snapshot).drop("uid").join(ids, C.DOMAIN).select(*snapshot.columns)
    return Repaired(SnapshotStore(spark, store_root, DIMENSION_SCHEMA).write(repaired, run_ts, "repaired"), set_aside)
