"""The history that the type-1 dimension refresh overwrites: which attributes a domain had, from when to when.

A version is a distinct combination of a row's domain, category and
attributes. Each committed snapshot is added to the history in turn. A commit
writes the versions that are open after it and those it closes, never the ones
closed before, so its size is that of the snapshot and not of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.schemas import DIMENSION_DDL, struct_of
from adgrain.sources.snapshots import SnapshotStore

VERSION = [*C.DIM_KEYS, *C.TRACKED]
HISTORY_SCHEMA = struct_of(DIMENSION_DDL.split(", created_at")[0] + ", valid_from timestamp, valid_to timestamp")


class DimensionHistory:
    """Validity intervals of dimension versions, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, SnapshotStore(spark, root, HISTORY_SCHEMA)

    def add(self, snapshot: DataFrame, committed_at: dt.datetime) -> None:
        """Add the snapshot committed at ``committed_at``, which must be later than all before.

        Open versions that it lacks are closed at that time, and versions that
        are not open begin then, also if they were there before. If a run
        fails, the history stays as it was.
        """
        last = self.store.current()
        if last is not None and last.run_ts.timestamp() >= committed_at.timestamp():
            raise ValueError(f"the history already holds a snapshot of {last.run_ts}")
        opened = self.store.read().where("valid_to IS NULL").select(*VERSION, "valid_from", F.lit(False).alias("now"))
        given = snapshot.select(*VERSION, F.lit(committed_at).alias("valid_from"), F.lit(True).alias("now"))
        # Grouping takes NULLs as equal, unlike a join.
        versions = opened.unionByName(given).groupBy(*VERSION).agg(F.min("valid_from").alias("valid_from"), F.max("now").alias("now"))
        closed = F.when(~F.col("now"), F.lit(committed_at)).cast("timestamp").alias("valid_to")
        self.store.write(versions.select(*VERSION, "valid_from", closed), committed_at)

    def read(self) -> DataFrame:
        """All versions with ``valid_from`` and ``valid_to``, which is NULL while a version is in force."""
        paths = self.store.paths()
        if not paths:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        closed = self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths).where("valid_to IS NOT NULL")
        return closed.unionByName(self.store.read().where("valid_to IS NULL"))

    def as_of(self, moment: dt.datetime) -> DataFrame:
        """The versions in force at ``moment``."""
        at = F.lit(moment)
        return self.read().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*VERSION)
