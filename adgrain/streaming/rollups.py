"""Keep the fact rollups and the performance fact current while fact files arrive.

Sums need no state: every micro-batch writes the sums of its own rows, by the
rollup's keys, to a folder of its own and then a completion record. Readers add
up the completed batches and apply the lookups as they are at that moment:

* a batch that is still being written, or whose attempt stopped, has no record
  and is not read; a replayed batch is written anew and counts once;
* late rows for earlier days are simply added;
* a changed lookup holds for everything that was ever delivered;
* compaction adds up the completed batches and records which ones it holds, so
  a batch counts in the compacted sums or by itself, never twice or not at all.

The performance stream records both facts this way. After each micro-batch it
rebuilds only the report days that the batch touched and replaces them in the
fact folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType

from adgrain import columns as C
from adgrain.operators.lookups import device_lookup, distinct_domain_meta
from adgrain.operators.rollups import rollup, sum_by
from adgrain.plans.performance import DEFAULT, PerformanceOptions, performance_rows
from adgrain.schemas import PERFORMANCE_SCHEMA, input_schema
from adgrain.sources.facts import replace_report_days
from adgrain.sources.tables import Tables, path_is_missing, require_columns, require_valid_inputs

LOOKUPS = ["domain_app_dim", "device_type_dim"]
RECORD_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("batches", ArrayType(LongType())),
    StructField("stream", StringType()),
])


@dataclass(frozen=True)
class FactRollup:
    table: str
    keys: list[str]
    measures: list[tuple[str, str]]

    @property
    def partial_schema(self) -> StructType:
        """Sums of the fact's own columns by the rollup's keys, devices by id."""
        source = {f.name: f.dataType for f in input_schema(self.table).fields}
        keys = [StructField(k, source[k]) for k in self.keys]
        wide = {src: DecimalType(28, 2) if isinstance(source[src], DecimalType) else LongType() for src, _ in self.measures}
        return StructType([*keys, *[StructField(src, kind) for src, kind in wide.items()]])


BID = FactRollup("bid_daily", C.BID_KEYS, C.BID_MEASURES)
CPR = FactRollup("cpr_daily", C.CPR_KEYS, C.CPR_MEASURES)


def _as(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# --- completed batches ------------------------------------------------------------------


def _write_sums(rows: DataFrame, log_path: str, spec: FactRollup, batches: list[int], stream_id: str | None = None) -> str:
    """Write the sums of ``rows`` to a new folder and record the stream's batches they stand for."""
    path = f"{log_path.rstrip('/')}/sums-{uuid.uuid4().hex}"
    _as(sum_by(rows, spec.keys, [(src, src) for src, _ in spec.measures]), spec.partial_schema).write.parquet(path)
    record = rows.sparkSession.createDataFrame([(path, batches, stream_id)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{log_path.rstrip('/')}/_completed")
    return path


def _completed(spark: SparkSession, log_path: str) -> list:
    """Records that hold every completed batch exactly once, the widest ones first."""
    try:
        records = spark.read.schema(RECORD_SCHEMA).parquet(f"{log_path.rstrip('/')}/_completed")
    except Exception as exc:
        if path_is_missing(exc):
            return []
        raise
    chosen, held = [], set()
    for record in sorted(records.collect(), key=lambda r: (-len(r.batches), r.path)):
        if not held & set(record.batches):
            chosen.append(record)
            held |= set(record.batches)
    return chosen


def require_own_log(spark: SparkSession, log_path: str, stream_id: str) -> None:
    """Stop if ``log_path`` holds batches of another stream.

    A stream with a new checkpoint counts its batches from 0 again and reads
    every file anew, so its batches can't be told from those already there.
    """
    others = {r.stream for r in _completed(spark, log_path) if r.stream} - {stream_id}
    if others:
        raise ValueError(f"{log_path} holds the sums of another stream ({min(others)}); use its checkpoint or a new folder")


def _sums(spark: SparkSession, paths: list[str], spec: FactRollup) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], spec.partial_schema)
    return spark.read.schema(spec.partial_schema).parquet(*paths)


def delivered_sums(spark: SparkSession, log_path: str, spec: FactRollup) -> DataFrame:
    """The sums of all completed batches; a group has a row for each batch that touched it."""
    return _sums(spark, [r.path for r in _completed(spark, log_path)], spec)


def read_rollup(spark: SparkSession, log_path: str, spec: FactRollup, lookups_root: str,
                domain_filter: str = "inner") -> DataFrame:
    """The rollup of everything delivered so far, under the current lookups."""
    lookups = Tables(spark, lookups_root)
    meta, devices = distinct_domain_meta(lookups.domain_app_dim), device_lookup(lookups.device_type_dim)
    sums = rollup(delivered_sums(spark, log_path, spec), meta, devices, spec.keys, spec.measures, domain_filter)
    return sums.withColumns({out: F.col(out).cast(spec.partial_schema[src].dataType) for src, out in spec.measures})


def compact_rollup(spark: SparkSession, log_path: str, spec: FactRollup) -> int:
    """Add up all completed batches, so that readers open one folder for them.

    Returns how many batches the compacted sums hold. May run while the stream
    does: batches completed later are read beside them. Earlier folders stay.
    """
    records = _completed(spark, log_path)
    batches = sorted(b for r in records for b in r.batches)
    if len(records) > 1:
        stream_id = max((r.stream for r in records if r.stream), default=None)
        _write_sums(_sums(spark, [r.path for r in records], spec), log_path, spec, batches, stream_id)
    return len(batches)


# --- streams ----------------------------------------------------------------------------


def fact_stream(spark: SparkSession, source_dir: str, table: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one fact table, read with its declared schema.

    Stops before anything is read if the files already there lack a column or
    hold it in another type.
    """
    files = spark.read.option("pathGlobFilter", file_pattern or "*")
    try:
        found = files.parquet(source_dir).schema
    except Exception as exc:
        if not path_is_missing(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    else:
        require_columns(found, input_schema(table), table)
    reader = spark.readStream.schema(input_schema(table))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_batches(stream: DataFrame, checkpoint_path: str, on_batch, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a stream that calls ``on_batch(rows, batch_id, stream_id)``; the stream's id lives as long as its checkpoint."""

    def call(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch, batch_id, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(call)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return writer.trigger(**trigger).start()


def start_rollup(spark: SparkSession, source_dir: str, spec: FactRollup, log_path: str, checkpoint_path: str,
                 file_pattern: str | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start recording the sums of one fact; returns the running query."""
    stream = fact_stream(spark, source_dir, spec.table, file_pattern)

    def on_batch(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        require_own_log(batch.sparkSession, log_path, stream_id)
        _write_sums(batch, log_path, spec, [batch_id], stream_id)

    return start_batches(stream, checkpoint_path, on_batch, available_now, processing_time)


def start_performance(spark: SparkSession, bid_source: str, cpr_source: str, lookups_root: str, state_root: str,
                      checkpoint_path: str, fact_path: str, run_ts: dt.datetime,
                      options: PerformanceOptions = DEFAULT, bid_pattern: str | None = None,
                      cpr_pattern: str | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the performance fact current.

    Each micro-batch records the sums of its bid and CPR rows, then rebuilds
    the report days it touched and replaces them in ``fact_path``.
    """
    require_valid_inputs(Tables(spark, lookups_root), LOOKUPS)
    bid = fact_stream(spark, bid_source, BID.table, bid_pattern).withColumn("fact", F.lit(BID.table))
    cpr = fact_stream(spark, cpr_source, CPR.table, cpr_pattern).withColumn("fact", F.lit(CPR.table))
    both = bid.unionByName(cpr, allowMissingColumns=True)

    def on_batch(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        session = batch.sparkSession
        tables, days = Tables(session, lookups_root), set()
        for spec in (BID, CPR):
            log_path = f"{state_root.rstrip('/')}/{spec.table}"
            require_own_log(session, log_path, stream_id)
            path = _write_sums(batch.where(F.col("fact") == spec.table), log_path, spec, [batch_id], stream_id)
            days |= {r[0] for r in _sums(session, [path], spec).select(C.DAY).distinct().collect() if r[0]}
        if not days:
            return
        for spec in (BID, CPR):
            sums = delivered_sums(session, f"{state_root.rstrip('/')}/{spec.table}", spec)
            setattr(tables, spec.table, sums.where(F.col(C.DAY).isin(sorted(days))))
        rows = performance_rows(tables, None, None, run_ts, options)
        replace_report_days(_as(rows, PERFORMANCE_SCHEMA), fact_path, sorted(days))

    return start_batches(both, checkpoint_path, on_batch, available_now, processing_time)
