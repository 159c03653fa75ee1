"""Streaming rollups and the streaming fact while files arrive, with restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans import performance as P
from adgrain.schemas import PERFORMANCE_SCHEMA
from adgrain.sources.tables import Tables
from adgrain.streaming import deliveries as D
from adgrain.streaming import rollups as S

from .conftest import tables_dir
from .frames import T1


def arrivals(df):
    """Three deliveries of a fact: early days, later days, then late and repeated rows."""
    early = df.where(F.col(C.DAY) <= "2025-04-05")
    later = df.where((F.col(C.DAY) > "2025-04-05") | F.col(C.DAY).isNull())
    late = df.where(F.col(C.DAY) == "2025-03-31").limit(50)
    return [early, later, late]


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


def assert_current(spark, log, source, lookups_root):
    tables = Tables(spark, lookups_root)
    meta = P.distinct_domain_meta(tables.domain_app_dim)
    want = P.bid_rollup(spark.read.parquet(source), meta, P.device_lookup(tables.device_type_dim))
    got = S.read_rollup(spark, log, S.BID, lookups_root)
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_bid_rollup_with_late_files_restarts_and_compaction(spark, scratch):
    root = tables_dir("sf0.001")
    source, log = f"{scratch}/source", f"{scratch}/log"
    for k, part in enumerate(arrivals(Tables(spark, root).bid_daily)):
        part.write.mode("append").parquet(source)
        # A fresh query each time: it resumes from the checkpoint.
        run_to_end(S.start_rollup(spark, source, S.BID, log, f"{scratch}/ckpt"))
        assert_current(spark, log, source, root)
        assert S.compact_rollup(spark, log, S.BID) == k + 1
        assert_current(spark, log, source, root)
    # A restart with nothing new changes nothing.
    run_to_end(S.start_rollup(spark, source, S.BID, log, f"{scratch}/ckpt"))
    assert_current(spark, log, source, root)


def test_compaction_while_a_batch_is_written_and_replayed(spark, scratch, monkeypatch):
    root = tables_dir("sf0.001")
    early, later, late = arrivals(Tables(spark, root).bid_daily)
    log, source = f"{scratch}/log", f"{scratch}/source"
    for k, part in enumerate((early, later)):
        part.write.mode("append").parquet(source)
        S._write_sums(part, log, S.BID, [k])
    # The third batch has written its sums but no record yet when the log is compacted.
    S._as(S.sum_by(late, S.BID.keys, [(m, m) for m, _ in S.BID.measures]), S.BID.partial_schema).write.parquet(f"{log}/sums-open")
    assert S.compact_rollup(spark, log, S.BID) == 2
    assert_current(spark, log, source, root)
    # Its replay completes, twice over, and a replay of a compacted batch follows.
    late.write.mode("append").parquet(source)
    for batch, rows in ((2, late), (2, late), (1, later)):
        S._write_sums(rows, log, S.BID, [batch])
    assert_current(spark, log, source, root)


def test_changed_lookups_hold_for_all_that_was_delivered(spark, scratch):
    tables = Tables(spark, tables_dir("sf0.001"))
    source, log, lookups = f"{scratch}/source", f"{scratch}/log", f"{scratch}/lookups"
    tables.device_type_dim.write.parquet(f"{lookups}/device_type_dim.parquet")
    tables.domain_app_dim.where("id % 2 = 0").write.parquet(f"{lookups}/domain_app_dim.parquet")
    parts = arrivals(tables.bid_daily)
    parts[0].write.mode("append").parquet(source)
    run_to_end(S.start_rollup(spark, source, S.BID, log, f"{scratch}/ckpt"))
    more = tables.domain_app_dim.where("id % 2 = 1").withColumn("SourceTable", F.lit("added for the test"))
    more.unionByName(tables.domain_app_dim.limit(40)).write.mode("append").parquet(f"{lookups}/domain_app_dim.parquet")
    parts[1].write.mode("append").parquet(source)
    run_to_end(S.start_rollup(spark, source, S.BID, log, f"{scratch}/ckpt"))
    assert_current(spark, log, source, lookups)


def test_performance_stream_matches_batch(spark, scratch):
    root = tables_dir("sf0.001")
    tables = Tables(spark, root)
    bid_src, cpr_src = f"{scratch}/bid", f"{scratch}/cpr"
    for bid_part, cpr_part in zip(arrivals(tables.bid_daily), arrivals(tables.cpr_daily), strict=True):
        bid_part.write.mode("append").parquet(bid_src)
        cpr_part.write.mode("append").parquet(cpr_src)
        run_to_end(
            S.start_performance(
                spark, bid_src, cpr_src, root, f"{scratch}/state", f"{scratch}/ckpt", f"{scratch}/fact", T1
            )
        )
    got = spark.read.schema(PERFORMANCE_SCHEMA).parquet(f"{scratch}/fact").select(*C.PERFORMANCE_COLUMNS)
    batch_tables = Tables(spark, root)
    batch_tables.bid_daily = spark.read.parquet(bid_src)
    batch_tables.cpr_daily = spark.read.parquet(cpr_src)
    want = P.performance_rows(batch_tables, None, None, T1)
    assert Counter(got.collect()) == Counter(want.collect())


def test_a_stream_of_wrong_columns_does_not_start(spark, scratch):
    Tables(spark, tables_dir("sf0.001")).bid_daily.withColumnRenamed("Fills", "Filled").write.parquet(f"{scratch}/source")
    with pytest.raises(ValueError, match="bid_daily.Fills"):
        S.start_rollup(spark, f"{scratch}/source", S.BID, f"{scratch}/log", f"{scratch}/ckpt")


def test_a_new_checkpoint_over_an_old_log_stops(spark, scratch):
    source, log = f"{scratch}/source", f"{scratch}/log"
    Tables(spark, tables_dir("sf0.001")).bid_daily.limit(100).write.parquet(source)
    run_to_end(S.start_rollup(spark, source, S.BID, log, f"{scratch}/one"))
    before = Counter(S.delivered_sums(spark, log, S.BID).collect())
    with pytest.raises(Exception, match="sums of another stream"):
        S.start_rollup(spark, source, S.BID, log, f"{scratch}/two").awaitTermination()
    assert Counter(S.delivered_sums(spark, log, S.BID).collect()) == before


def test_only_first_deliveries_are_copied(spark, scratch):
    """Repeats within a file, across files and after restarts, also with a new checkpoint."""
    bid = Tables(spark, tables_dir("sf0.001")).bid_daily
    source, copy = f"{scratch}/source", f"{scratch}/copy"
    want = set()
    for part in (*arrivals(bid), bid):
        part.write.mode("append").parquet(source)
        want |= set(part.collect())
        run_to_end(D.start_first_deliveries(spark, source, "bid_daily", copy, f"{scratch}/ckpt", max_files_per_trigger=3))
        assert Counter(D.first_deliveries(spark, "bid_daily", copy).collect()) == Counter(want)
    assert len(want) < bid.count()
    run_to_end(D.start_first_deliveries(spark, source, "bid_daily", copy, f"{scratch}/new"))
    assert Counter(D.first_deliveries(spark, "bid_daily", copy).collect()) == Counter(want)
