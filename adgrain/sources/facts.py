"""Writing the performance fact, partitioned by report day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.schemas import PERFORMANCE_SCHEMA


def append_fact(df: DataFrame, path: str) -> None:
    """Append rows to the fact folder. There is no check for an earlier load,
    so running a day twice stores it twice; use ``replace_report_days`` for
    reruns."""
    df.select(*C.PERFORMANCE_COLUMNS).write.mode("append").partitionBy(C.DAY).parquet(path)


def replace_report_days(df: DataFrame, path: str, days: list[dt.date]) -> list[dt.date]:
    """Replace exactly the partitions of ``days`` with the rows of ``df``.

    The rows are written in one pass with dynamic partition overwrite, which
    replaces every day that has rows and leaves all other days alone. The days
    written are observed during that same pass; a requested day that came back
    empty is then overwritten with an empty file, so no row of an earlier load
    stays behind. Returns the requested days that came back empty.
    """
    wanted = sorted(set(days))
    observation = Observation("written_days")
    rows = df.where(F.col(C.DAY).isin(wanted)).observe(observation, F.collect_set(C.DAY).alias("days"))
    (
        rows.select(*C.PERFORMANCE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(C.DAY)
        .parquet(path)
    )
    written = set(observation.get["days"] or [])
    empty = [d for d in wanted if d not in written]
    if empty:
        spark = df.sparkSession
        day_schema = PERFORMANCE_SCHEMA.fieldNames()
        no_rows = spark.createDataFrame([], PERFORMANCE_SCHEMA).select(*[c for c in day_schema if c != C.DAY])
        for day in empty:
            no_rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{C.DAY}={day.isoformat()}")
    return empty
