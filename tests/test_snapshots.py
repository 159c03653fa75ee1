"""Committed dimension snapshots: reruns, failures and the first load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.operators.merge import AmbiguousUpdateError
from adgrain.plans import dimension as D
from adgrain.schemas import DIMENSION_SCHEMA
from adgrain.sources.snapshots import SnapshotStore

from .conftest import tables_dir
from .frames import T1, T2, frame, naive


def store(spark, root):
    return SnapshotStore(spark, root, DIMENSION_SCHEMA)


def test_rerun_adds_only_null_domain_copies(spark, scratch):
    root = tables_dir("sf0.01")
    first_snapshot = f"{root}/domain_category_dim.parquet"
    D.refresh_dimension(spark, root, scratch, T1, first_snapshot=first_snapshot)
    first = store(spark, scratch).read().cache()
    D.refresh_dimension(spark, root, scratch, T2, first_snapshot=first_snapshot)
    second = store(spark, scratch).read().cache()
    named = F.col(C.DOMAIN).isNotNull()
    assert sorted(first.where(named).collect()) == sorted(second.where(named).collect())
    null_feed_tokens = D.feed_tokens(spark, root).where(F.col(C.DOMAIN).isNull()).count()
    added = second.where(~named).subtract(first.where(~named))
    assert added.count() == null_feed_tokens
    assert added.where(F.col("created_at") != F.lit(T2)).count() == 0


def write_inputs(spark, root, feed, categories):
    frame(spark, "domain_source", feed).write.parquet(f"{root}/domain_source.parquet")
    frame(spark, "category_dim", categories).write.parquet(f"{root}/category_dim.parquet")


def test_failed_refresh_keeps_committed_snapshot(spark, scratch):
    categories = [(1, "News", None, None)]
    write_inputs(spark, f"{scratch}/day1", [("g", "1,1", "G", None, None, None)], categories)
    write_inputs(spark, f"{scratch}/day2", [("g", "1,1", "G2", None, None, None)], categories)
    snapshots = f"{scratch}/snapshots"
    # First load: no snapshot yet, so the dimension is built from the feed alone.
    path = D.refresh_dimension(spark, f"{scratch}/day1", snapshots, T1)
    assert store(spark, snapshots).current().path == path
    assert store(spark, snapshots).read().count() == 2
    # Each of the two rows now has two staged partners and a changed tier.
    with pytest.raises(AmbiguousUpdateError, match="ambiguous dimension update"):
        D.refresh_dimension(spark, f"{scratch}/day2", snapshots, T2)
    current = store(spark, snapshots)
    assert current.current().path == path
    rows = current.read().collect()
    assert [r.IAB2_TIER_1_NAME for r in rows] == ["G", "G"]
    assert {r.last_modified_at for r in rows} == {naive(T1)}


def test_snapshot_folders_are_never_reused(spark, scratch):
    categories = [(1, "News", None, None)]
    write_inputs(spark, f"{scratch}/in", [("a", "1", "A", None, None, None)], categories)
    first = D.refresh_dimension(spark, f"{scratch}/in", f"{scratch}/s", T1)
    second = D.refresh_dimension(spark, f"{scratch}/in", f"{scratch}/s", T2)
    assert first != second
    assert store(spark, f"{scratch}/s").current().version == 2
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count() == 1


def test_a_snapshot_without_ids_stops_the_refresh(spark, scratch):
    write_inputs(spark, f"{scratch}/in", [("a", "1", "A", None, None, None)], [(1, "News", None, None)])
    D.refresh_dimension(spark, f"{scratch}/in", f"{scratch}/first", T1)
    renamed = store(spark, f"{scratch}/first").read().withColumnRenamed("uid", "id")
    renamed.write.parquet(f"{scratch}/renamed")
    with pytest.raises(ValueError, match="snapshot.uid"):
        D.refresh_dimension(spark, f"{scratch}/in", f"{scratch}/next", T2, first_snapshot=f"{scratch}/renamed")
    assert store(spark, f"{scratch}/next").current() is None


def test_named_table_keeps_its_own_columns(spark, scratch):
    feed = [("a", "1,2", "A2", None, None, None), ("b", "1", "B", None, None, None)]
    write_inputs(spark, f"{scratch}/old", [("a", "1", "A", None, None, None)], [(1, "News", None, None)])
    write_inputs(spark, f"{scratch}/new", feed, [(1, "News", None, None)])
    D.refresh_dimension(spark, f"{scratch}/old", f"{scratch}/store", T1)
    names = {"dims_of_test": None, "feed_of_test": "domain_source", "categories_of_test": "category_dim"}
    store(spark, f"{scratch}/store").read().withColumn("note", F.lit("ours")).write.saveAsTable("dims_of_test", path=f"{scratch}/dims")
    for name, table in list(names.items())[1:]:
        spark.read.parquet(f"{scratch}/new/{table}.parquet").write.saveAsTable(name, path=f"{scratch}/{name}")
    try:
        D.refresh_named_table(spark, *names, f"{scratch}/named", T2)
        rows = {(r.DOMAIN_NAME, r.METACATEGORY_ID): (r.IAB2_TIER_1_NAME, r.note) for r in spark.table("dims_of_test").collect()}
    finally:
        for name in names:
            spark.sql(f"DROP TABLE {name}")
    assert rows == {("a", "1"): ("A2", "ours"), ("a", "2"): ("A2", None), ("b", "1"): ("B", None)}
