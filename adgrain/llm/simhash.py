"""Groups of documents whose SimHash fingerprints differ in few bits, found with vantage-point trees.

Fingerprints that differ in at most three bits differ in at most one bit of
their first or of their second half. For each half, a tree splits all
fingerprints by their Hamming distance from vantage points. By the triangle
inequality, a fingerprint can have partners on the near side of a split only
if it lies no further beyond the border than the partners may differ; such
fingerprints are handed to both sides. The upper levels of a tree deal the
fingerprints to shards, and each shard goes on splitting until few are left to
be compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.components import WAITING, connected_components, forest
from adgrain.sources.shared import staged

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Bits by which linked fingerprints may differ.
MOST_BITS = 3
WHOLE = np.uint64(2**64 - 1)
#: The halves of a fingerprint. One of them differs in no more than half of MOST_BITS.
HALVES = (np.uint64(2**64 - 2**32), np.uint64(2**32 - 1))
#: Fingerprints that are compared with one another without a further split.
LEAF = 512
#: Fingerprints meant for one shard.
SHARD = 20_000
#: Fingerprints that the upper levels of the trees are chosen by.
SAMPLE = 200_000
#: Least number of them in a shard.
SHARD_SAMPLE = 32
#: Vantage points tried for a split, and fingerprints they are tried on.
TRIALS, TRIED = 6, 2_000


def fingerprint(text: str | None) -> int:
    """Each bit that is set in over half the hashes of the text's three-word runs; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    joined, length = b" ".join(words), min(SHINGLE_WORDS, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[length - 1 :], strict=False)]
    hashes, counts = np.array(hashes, "<u8"), np.zeros(64, np.int64)
    for k in range(0, len(hashes), 50_000):
        part = hashes[k : k + 50_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


class Split(NamedTuple):
    """Fingerprints within ``radius`` of ``vantage``, in the bits of ``mask``, lie on the near side."""

    mask: np.uint64
    slack: int
    vantage: np.uint64
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which points go to the near side and which to the far side; those just beyond the border go to both."""
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.radius + self.slack, distance > self.radius


def best_split(points: np.ndarray, half: np.uint64) -> Split | None:
    """The split that leaves the fewest comparisons, or None if none saves any."""
    tried = points[:: -(-len(points) // TRIED)]
    best, least = None, 0.9 * len(tried) ** 2
    for mask, slack in ((half, MOST_BITS // 2), (WHOLE, MOST_BITS)):
        for vantage in tried[:: -(-len(tried) // TRIALS)]:
            within = np.cumsum(np.bincount(np.bitwise_count((tried ^ vantage) & mask), minlength=70))
            near, far = within[slack : slack + 64], len(tried) - within[:64]
            cost = near.astype(float) ** 2 + far.astype(float) ** 2
            if cost.min() < least:
                best, least = Split(mask, slack, vantage, int(cost.argmin())), cost.min()
    return best


def grow(sample: np.ndarray, half: np.uint64, most: int) -> tuple | None:
    """A tree (split, near tree, far tree) whose leaves, None, hold at most ``most`` of the sample where it can be split."""
    split = best_split(sample, half) if len(sample) > most else None
    return split and (split, *(grow(sample[side], half, most) for side in split.sides(sample)))


def leaves(tree: tuple | None, points: np.ndarray, at: np.ndarray, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(number of a leaf, the places of the points that it holds)."""
    if tree is None:
        yield path, at
        return
    for branch, side in enumerate(tree[0].sides(points[at])):
        yield from leaves(tree[1 + branch], points, at[side], 2 * path + branch)


def linked(points: np.ndarray, half: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays with the places of linked points; a pair may be found more than once."""
    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        split = best_split(points[at], half) if len(at) > LEAF else None
        if split:
            todo += [at[side] for side in split.sides(points[at])]
            continue
        for k in range(0, len(at), LEAF):
            # Only points with a partner are looked at one by one.
            near = np.bitwise_count(points[at[k : k + LEAF], None] ^ points[at]) <= MOST_BITS
            for row in np.flatnonzero(near.sum(axis=1) > 1):
                partners = at[k + row :][near[row, k + row :]]
                yield np.full(len(partners), at[k + row]), partners


def _link_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
    points, ids = shard["bits"].to_numpy(np.int64).view(np.uint64), shard["class_id"].to_numpy()
    waiting, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for pair in linked(points, HALVES[key[0]]):
        waiting.append(pair)
        size += len(pair[0])
        if size >= WAITING:
            waiting, size = [forest(*map(np.concatenate, zip(*waiting, strict=True)))], 0
    one, other = forest(*map(np.concatenate, zip(*waiting, strict=True)))
    return pd.DataFrame({"node": ids[one], "other": ids[other]})


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64))


def similar_fingerprints(classes: DataFrame) -> DataFrame:
    """(node, other): links that join all class_ids connected by fingerprints (``bits``) at most three bits apart."""
    sample = classes.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    most = max(SHARD_SAMPLE, SHARD * len(sample) // max(classes.count(), 1))
    trees = [grow(sample, half, most) for half in HALVES]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["bits"].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                names, places = zip(*leaves(tree, points, np.arange(len(points))), strict=True)
                leaf = np.repeat(np.array(list(map(str, names)), object), list(map(len, places)))
                yield batch.iloc[np.concatenate(places)].assign(half=half, leaf=leaf)

    shards = classes.select("class_id", "bits").mapInPandas(deal, "class_id long, bits long, half int, leaf string")
    return shards.groupBy("half", "leaf").applyInPandas(_link_shard, "node long, other long")


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents whose fingerprints are linked.

    Fingerprints are linked if they differ in at most three bits, and
    ``component_id`` is the smallest doc_id that links lead to. Words are the
    stretches between ASCII white space, with ASCII letters lower-cased;
    texts of one or two words are one run as a whole. Null texts and texts
    without words have the fingerprint zero, which is linked like any other.

    Rows without a doc_id link nothing and have no component. Repeated rows
    are alike. doc_ids are whole numbers. Other columns are not read.
    """
    find = F.pandas_udf(_fingerprints, "long")
    found = staged(documents.select("doc_id", find("text").alias("bits")), "fingerprints")
    classes = found.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").cast("long").alias("class_id"))
    classes = staged(classes, "classes")
    joined = connected_components(similar_fingerprints(classes)).withColumnRenamed("node", "class_id")
    groups = classes.join(joined, "class_id", "left").select("bits", F.coalesce("component", "class_id").alias("component_id"))
    result = found.join(staged(groups, "groups"), "bits", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return result.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), component)
