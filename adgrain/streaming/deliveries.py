"""Clean copies of the facts while files arrive, without rows that were delivered before.

Repeats may come at any time, so nothing may ever be forgotten. Instead of
keeping every row in streaming state, each micro-batch is compared with the
keys of the copy itself: 128-bit hashes of whole rows, of which only those of
the batch's report days are read. A batch is written to a folder of its own
and is then recorded; a replayed batch writes a new folder, and only one
recorded folder of each batch is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from adgrain import columns as C
from adgrain.schemas import input_schema
from adgrain.sources.tables import path_is_missing
from adgrain.streaming.rollups import fact_stream, start_batches

RECORD_SCHEMA = "batch bigint, stream string, path string"
KEYS = ["_key1", "_key2"]


def _with_keys(rows: DataFrame) -> DataFrame:
    """Rows with two hashes of all their columns, in which NULLs count by their place."""
    values = [F.col(c) for c in rows.columns] + [F.isnull(c) for c in rows.columns]
    return rows.withColumns({key: F.xxhash64(F.lit(seed), *values) for seed, key in enumerate(KEYS)})


def _records(spark: SparkSession, copy_path: str) -> list:
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(f"{copy_path}/_completed").collect()
    except Exception as exc:
        if path_is_missing(exc):
            return []
        raise


def _copied(spark: SparkSession, table: str, records: list) -> DataFrame:
    """The rows of recorded batches; a batch recorded twice counts once."""
    schema = StructType([*input_schema(table).fields, *[StructField(key, LongType()) for key in KEYS]])
    paths = list({(r.stream, r.batch): r.path for r in sorted(records, key=lambda r: r.path)}.values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def first_deliveries(spark: SparkSession, table: str, copy_path: str) -> DataFrame:
    """The clean copy of a fact: every distinct row delivered so far, once."""
    copy_path = copy_path.rstrip("/")
    return _copied(spark, table, _records(spark, copy_path)).drop(*KEYS)


def start_first_deliveries(
    spark: SparkSession,
    source_dir: str,
    table: str,
    copy_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start copying a fact's new rows to ``copy_path``; returns the running query.

    A row is a repeat if an earlier one equals it in every column, NULLs
    included. A restart with the same checkpoint neither loses nor repeats a
    row, and a new checkpoint over the same copy only adds what is missing.
    """
    stream = fact_stream(spark, source_dir, table, file_pattern, max_files_per_trigger)
    copy_path = copy_path.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        session = batch.sparkSession
        # A replay of this stream's batch must not take its own earlier attempt for a delivery.
        records = [r for r in _records(session, copy_path) if (r.stream, r.batch) != (stream_id, batch_id)]
        rows = _with_keys(batch).dropDuplicates(KEYS).persist()
        try:
            days = [r[0] for r in rows.select(C.DAY).distinct().collect()]
            day = F.col(C.DAY)
            known = _copied(session, table, records).where(day.isin([d for d in days if d]) | (day.isNull() if None in days else F.lit(False)))
            path = f"{copy_path}/rows-{uuid.uuid4().hex}"
            rows.join(known.select(*KEYS), KEYS, "left_anti").select(*batch.columns, *KEYS).write.parquet(path)
        finally:
            rows.unpersist()
        record = session.createDataFrame([(batch_id, stream_id, path)], RECORD_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{copy_path}/_completed")

    return start_batches(stream, checkpoint_path, on_batch, available_now, processing_time)
