"""The performance fact as a table of the session's catalog, kept in line with the facts it is made from.

A stored day may be missing, appended twice by a rerun, or older than late
fact rows. ``sync_performance_table`` finds such days by comparing each stored
day with what the facts now give, as multisets of rows: a day's fingerprint is
its number of rows and two sums of row hashes, which do not depend on the
order of rows. Only days that differ are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans.performance import DEFAULT, FACT_INPUTS, PerformanceOptions, performance_rows
from adgrain.schemas import PERFORMANCE_SCHEMA, input_schema
from adgrain.sources.tables import Tables, require_columns

STAMPS = ("created_at", "last_modified_at")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_performance_table(rows: DataFrame, name: str, path: str | None = None) -> None:
    """Store fact rows as the new catalog table ``name``, partitioned by report day."""
    rows.write.partitionBy(C.DAY).saveAsTable(name, format="parquet", path=path)


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """(ReportDay, fingerprint): equal for two sets of fact rows if they hold the same rows equally often, stamps aside."""
    kinds = {f.name: f.dataType for f in PERFORMANCE_SCHEMA.fields if f.name not in STAMPS}
    values = [F.col(c).cast(kind) for c, kind in kinds.items()]
    # Hashes pass over NULLs, so where they stand is hashed too.
    values += [F.isnull(c) for c in kinds]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(C.DAY).agg(F.struct(F.count(F.lit(1)), *sums).alias("fingerprint"))


def differing_days(stored: DataFrame, current: DataFrame) -> list[dt.date]:
    """Non-NULL report days whose rows differ between two sets of fact rows."""
    one, two = day_fingerprints(stored).alias("one"), day_fingerprints(current).alias("two")
    both = one.join(two, C.DAY, "full").where("ReportDay IS NOT NULL AND NOT (one.fingerprint <=> two.fingerprint)")
    return sorted(r[0] for r in both.select(C.DAY).collect())


@contextmanager
def _replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwrites replace the partitions that have new rows, and no others."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def replace_table_days(rows: DataFrame, target: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days`` in a catalog table by ``rows``; days without rows are emptied.

    Columns are matched by name. Columns that only the table has become NULL.
    """
    spark = rows.sparkSession
    fields = spark.table(target).schema.fields
    given = {c.lower() for c in rows.columns}
    values = [(F.col(f.name) if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields if f.name != C.DAY)
    observed = Observation("written_days")
    rows = rows.where(F.col(C.DAY).isin(days)).observe(observed, F.collect_set(C.DAY).alias("days"))
    with _replacing_partitions(spark):
        rows.select(*values).write.insertInto(target, overwrite=True)
        for day in sorted(set(days) - set(observed.get["days"] or [])):
            spark.sql(f"INSERT OVERWRITE {target} PARTITION ({C.DAY} = DATE'{day}') BY NAME SELECT {none} WHERE false")


def sync_performance_table(
    spark: SparkSession,
    target: str,
    inputs: Mapping[str, str],
    run_ts: dt.datetime,
    options: PerformanceOptions = DEFAULT,
) -> list[dt.date]:
    """Rewrite the days of the catalog table ``target`` that differ from what the facts now give; returns them.

    ``inputs`` names the catalog table of each input (``domain_app_dim``,
    ``device_type_dim``, ``cpr_daily``, ``bid_daily``). Every day of the facts
    or of the table is compared, stamps aside and copies counted. Days that
    agree are not written and keep their stamps, so a second run writes
    nothing; days that the facts no longer give are emptied. If a run stops
    while it writes, the next one finds the days it left unfinished.
    """
    tables = Tables(spark, "")
    for name in FACT_INPUTS:
        rows = spark.table(inputs[name])
        require_columns(rows.schema, input_schema(name), inputs[name])
        setattr(tables, name, rows)
    stored = spark.table(target)
    require_columns(stored.schema, PERFORMANCE_SCHEMA, target)
    days = differing_days(stored, performance_rows(tables, None, None, run_ts, options))
    if days:
        for name in ("cpr_daily", "bid_daily"):
            setattr(tables, name, getattr(tables, name).where(F.col(C.DAY).isin(days)))
        replace_table_days(performance_rows(tables, None, None, run_ts, options), target, days)
    return days
