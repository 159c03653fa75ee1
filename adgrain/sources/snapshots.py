"""Versioned snapshots of the domain/category dimension.

Parquet has no in-place MERGE, so each refresh writes a complete next snapshot
to a folder of its own and only then records it in a small manifest table.
Readers take the newest manifest entry, so:

* a snapshot is never written over an input (every write targets a new folder
  and refuses to overwrite an existing one);
* a run that fails or stops part-way leaves the previous snapshot current,
  because its folder never reaches the manifest;
* a restarted run starts again from the last snapshot that was committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adgrain.schemas import struct_of
from adgrain.sources.shared import remove_folder
from adgrain.sources.tables import path_is_missing, require_columns

MANIFEST_SCHEMA = struct_of("version bigint, path string, run_ts timestamp, committed_at timestamp, label string")


class SnapshotStore:
    """Snapshots of one table under ``root``: data in ``root/snapshots/...``,
    commit records in ``root/_manifest``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:
            if path_is_missing(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def current(self):
        """The newest committed manifest entry, or None before the first write."""
        return self._manifest().orderBy(F.desc("version")).first()

    def paths(self) -> list[str]:
        """The folders of all committed snapshots, oldest first."""
        return [r.path for r in self._manifest().orderBy("version").collect()]

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """The current snapshot; ``default`` (or an empty table with the schema)
        when nothing has been committed yet. It may have more columns than the
        schema; a missing or mistyped one raises an error."""
        entry = self.current()
        if entry is None and default is None:
            return self.spark.createDataFrame([], self.schema)
        snapshot = default if entry is None else self.spark.read.parquet(entry.path)
        require_columns(snapshot.schema, self.schema, "snapshot")
        return snapshot

    def stage(self, df: DataFrame) -> tuple[DataFrame, str]:
        """``df`` written once to a new folder of this store and read back, and the folder."""
        path = f"{self.root}/staged/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop_staged(self, path: str) -> None:
        """Remove a folder that ``stage`` wrote in this run."""
        remove_folder(self.spark, path)

    def write(self, df: DataFrame, run_ts: dt.datetime, label: str | None = None) -> str:
        """Write ``df`` as the next snapshot and commit it, with an optional
        label stored in the manifest; returns its folder."""
        entry = self.current()
        version = 1 if entry is None else entry.version + 1
        path = f"{self.root}/snapshots/v{version:08d}-{uuid.uuid4().hex[:12]}"
        # errorifexists: a snapshot folder is never reused, so no input is overwritten.
        df.write.mode("errorifexists").parquet(path)
        record = [(version, path, run_ts, dt.datetime.now(dt.timezone.utc), label)]
        self.spark.createDataFrame(record, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )
        return path
