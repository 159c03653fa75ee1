"""Properties of the refresh on generated tables with NULLs, repeats and padding."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adgrain.plans import dimension as D
from adgrain.schemas import DIMENSION_SCHEMA

from .frames import T0, T1, T2, md5_row_uid, md5_uid, naive, tables

CATEGORIES = [(1, "News", "d1", None), (2, "Sport", None, "C2"), (None, "Nameless", None, None)]
TRACKED = 7
domains = st.sampled_from(["a", "b", "c", "A", "a ", None])
tokens = st.sampled_from(["1", "2", " 1", "01", "", "9", "\t2"])
lists = st.one_of(st.none(), st.lists(tokens, min_size=1, max_size=3).map(",".join))
tiers = st.sampled_from(["x", "y", None])
feed_rows = st.tuples(domains, lists, tiers, tiers, st.none(), st.none())
snapshot_rows = st.tuples(
    domains,
    st.sampled_from(["1", "2", "", "01"]),
    st.sampled_from(["News", "Sport", "Old", None]),
    st.none(),
    st.none(),
    tiers,
    tiers,
    st.none(),
    st.none(),
    st.just(T0),
    st.just(T0),
    st.sampled_from(["u1", "u2", "u3", None]),
)
PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def staged_model(feed, snapshot):
    """Staged (domain, token, 7 tracked values) rows, one per existing uid."""
    names = {str(u): (n, d, c) for u, n, d, c in CATEGORIES if u is not None}
    uids = {}
    for row in snapshot:
        if row[0] is not None and row[11] is not None:
            uids.setdefault(row[0], set()).add(row[11])
    out = []
    for domain, lst, t1, t2, t3, t4 in feed:
        for tok in (lst or "").split(","):
            tok = tok.strip()
            attrs = names.get(tok, (None, None, None))
            for _ in uids.get(domain, {None}) if domain is not None else [None]:
                out.append((domain, tok, *attrs, t1, t2, t3, t4))
    return out


def must_fail(feed, snapshot):
    staged = staged_model(feed, snapshot)
    for row in snapshot:
        partners = [s for s in staged if row[0] is not None and (s[0], s[1]) == (row[0], row[1])]
        changed = any(
            any(a is not None and b is not None and a != b for a, b in zip(row[2:9], s[2:9])) for s in partners
        )
        if changed and len(partners) > 1:
            return True
    return False


@PROFILE
@given(feed=st.lists(feed_rows, max_size=6), snapshot=st.lists(snapshot_rows, max_size=6))
def test_snapshot_rows_survive_once(spark, feed, snapshot):
    t = tables(spark, domain_source=feed, category_dim=CATEGORIES)
    previous = spark.createDataFrame(snapshot, DIMENSION_SCHEMA)
    result = D.next_snapshot(t, previous, T1, new_uid=md5_uid)
    if must_fail(feed, snapshot):
        try:
            result.collect()
        except Exception as exc:
            assert "ambiguous dimension update" in str(exc)
            return
        raise AssertionError("the refresh should have failed")
    rows = result.collect()
    old = [r for r in rows if r.created_at == naive(T0)]
    assert Counter((r.DOMAIN_NAME, r.METACATEGORY_ID, r.uid) for r in old) == Counter(
        (s[0], s[1], s[11]) for s in snapshot
    )
    keys = {(s[0], s[1]) for s in snapshot if s[0] is not None}
    inserted = [s for s in staged_model(feed, snapshot) if (s[0], s[1]) not in keys]
    assert len(rows) == len(snapshot) + len(inserted)
    assert all(r.created_at == r.last_modified_at == naive(T1) for r in rows if r.created_at != naive(T0))


@PROFILE
@given(feed=st.lists(feed_rows, max_size=6), snapshot=st.lists(snapshot_rows, max_size=4))
def test_second_run_with_all_fixes_changes_nothing(spark, feed, snapshot):
    t = tables(spark, domain_source=feed, category_dim=CATEGORIES)
    previous = spark.createDataFrame(snapshot, DIMENSION_SCHEMA)
    try:
        first = D.next_snapshot(t, previous, T1, D.ALL_FIXES, md5_row_uid).collect()
    except Exception as exc:
        assert "ambiguous dimension update" in str(exc)
        return
    staged = D.stage(t, previous, T1, D.ALL_FIXES, md5_row_uid).collect()
    if len({(s.DOMAIN_NAME, s.METACATEGORY_ID) for s in staged}) < len(staged):
        return
    again = D.next_snapshot(t, spark.createDataFrame(first, DIMENSION_SCHEMA), T2, D.ALL_FIXES, md5_row_uid)
    assert Counter(again.collect()) == Counter(first)
