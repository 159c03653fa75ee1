"""Small input tables built in the tests, with the library's schemas."""

from __future__ import annotations

import datetime as dt
import decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from adgrain.schemas import input_schema

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2025, 4, 14, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2025, 4, 15, 6, 0, tzinfo=UTC)


def naive(ts: dt.datetime) -> dt.datetime:
    """The form in which Spark returns a timestamp of a UTC session."""
    return ts.astimezone(UTC).replace(tzinfo=None)


def frame(spark, table, rows):
    schema = input_schema(table)
    fixed = []
    for row in rows:
        values = []
        for field, v in zip(schema.fields, row):
            if v is not None and field.dataType.typeName() == "decimal":
                v = decimal.Decimal(str(v))
            values.append(v)
        fixed.append(tuple(values))
    return spark.createDataFrame(fixed, schema)


def tables(spark, **rows):
    """An object with one DataFrame attribute per given table."""
    return SimpleNamespace(**{name: frame(spark, name, r) for name, r in rows.items()})


def md5_uid():
    """Reproducible stand-in for random ids: md5 of domain and token."""
    return F.md5(F.concat_ws("|", F.coalesce(F.col("DOMAIN_NAME"), F.lit("")), F.col("METACATEGORY_ID")))


def md5_row_uid():
    """Reproducible per-feed-row id (before the list is split)."""
    return F.md5(F.concat_ws("|", F.coalesce(F.col("DOMAIN_NAME"), F.lit("")), F.coalesce(F.col("METACATEGORY"), F.lit(""))))
