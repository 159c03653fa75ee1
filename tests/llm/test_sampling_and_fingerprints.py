"""Importance resampling and SimHash groups against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from adgrain.llm import resampling, simhash
from tests.llm.texts import SCHEMA, frame, invented, odd_texts


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_draw(texts: dict[int, str | None], target: list[str | None], percent: int, least_words: int) -> dict:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        found = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), [crc32(f.encode()) % 10_000 for f in found]

    bags = {k: runs(t) for k, t in texts.items()}
    s, t = Counter(b for _, bag in bags.values() for b in bag), Counter(b for text in target for b in runs(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    rows, able = {}, []
    for k, (words, bag) in bags.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in bag)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[k] = [len(bag), weight, score, None]
        able += [(-score, k)] if words >= least_words else []
    for rank, (_, k) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[k][3] = rank
    return rows


@pytest.mark.parametrize("few", [resampling.FEW_KEYS, 1])
def test_draw_equals_a_plain_sort(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW_KEYS", few)
    texts = dict(enumerate([*odd_texts(), *(" ".join(invented(k, 15 + k % 40)) for k in range(200))]))
    target = [" ".join(invented(k, 300, 50)) for k in range(3)] + [None, ""]
    documents = frame(spark, list(texts.values()), list(texts)).repartition(7)
    found = resampling.resample(documents, frame(spark, target), percent=30)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == plain_draw(texts, target, 30, 20)


def test_draw_of_repeated_rows_and_of_nothing(spark):
    text = " ".join(invented(1, 40))
    ids = [5, 5, 5, 5, None, 3]
    found = resampling.resample(frame(spark, [text] * 6, ids), frame(spark, []), percent=60).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert [r.score for r in found if r.doc_id is None] == [None]
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]), 42) for k in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: dict[int, int]) -> dict[int, int]:
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if group[b] < group[a] and (bits[a] ^ bits[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_groups_equal_all_pairs(spark):
    longer = [invented(k, 900) for k in range(12)]
    near = [" ".join([*w[:-n], *invented(50 + n, n)]) for w in longer for n in (1, 2, 30)]
    texts = [*odd_texts(), *map(" ".join, longer), *near]
    bits = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    want = {k: (f"{bits[k]:016x}", g) for k, g in plain_groups(bits).items()}
    assert len({g for _, g in want.values()}) < len(texts) - 10
    found = simhash.fingerprint_groups(frame(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want


def test_trees_lose_no_link(spark, monkeypatch):
    """Small shards and leaves, so that both levels of the trees split; many fingerprints lie close together."""
    monkeypatch.setattr(simhash, "SHARD", 150)
    pick = random.Random(2)
    points = {pick.getrandbits(64) for _ in range(1500)}
    for centre in list(points)[:150]:
        for _ in range(4):
            centre ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            points.add(centre)
    points |= {(7 << 40) ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    bits = np.array(sorted(points), np.uint64)
    classes = spark.createDataFrame(list(enumerate(bits.view(np.int64).tolist())), "class_id long, bits long").repartition(4)
    links = [tuple(r) for r in simhash.similar_fingerprints(classes).collect()]
    assert all(int(bits[a] ^ bits[b]).bit_count() <= 64 for a, b in links)

    def groups(pairs):
        root = np.arange(len(bits))
        for _ in range(60):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root.tolist()

    near = np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 3, 1))
    assert groups(links) == groups(near.tolist())


def test_fingerprints_without_ids_and_of_nothing(spark):
    found = simhash.fingerprint_groups(frame(spark, [None, "", "a b c", "a b c", None], [4, 2, 9, None, 4])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, None), (2, 2), (4, 2), (4, 2), (9, 9)]
    assert simhash.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
