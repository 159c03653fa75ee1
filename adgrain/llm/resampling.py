"""Importance resampling: draws the documents that look most like a target collection.

Texts are bags of hashed word runs. A bucket's gain is the log of how much
more often the target uses it than the corpus, and a document's weight is the
sum of its gains, read from one array. Adding Gumbel noise to the weights and
taking the highest sums is a draw without replacement in proportion to the
exponentials of the weights.

The cutoff is found by weighted medians of medians. Each task reports the
median of the keys it still holds; the median of those, weighted by what each
task holds, is the next pivot. It discards at least a quarter of the keys, and
no task or driver ever holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.decontamination import benchmark_words
from adgrain.llm.ordering import numbered
from adgrain.sources.shared import staged

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 3
#: Gains and noise are whole numbers of thousandths, so that sums are exact in any order.
SCALE = 1000
#: Keys from which on the rest of the selection is sorted in one place.
FEW_KEYS = 10_000

KEY = ["loss", "doc_id", "row"]


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of each run of one to three consecutive words, repeats included."""
    text, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = [crc32(text[a : b - 1]) for n in range(RUN_WORDS) for a, b in zip(starts, ends[n:], strict=False)]
    return np.array(hashes, np.int64) % BUCKETS


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(feature_buckets(benchmark_words(text)), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": used, "n": counts[used]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    counted = texts.select("text").mapInPandas(_counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and in the corpus, in thousandths."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def _weigh(gains: np.ndarray):
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = benchmark_words(text)
            buckets = feature_buckets(words)
            rows.append((len(words), len(buckets), int(gains[buckets].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(doc_id: str, seed: int):
    """Noise in thousandths that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(-SCALE * F.log(-F.log(chance)))


def _halves(pivot: tuple[int, int, int] | None):
    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For the task's keys up to the pivot and for those after it, their number and median."""
        keys = [batch[KEY].to_numpy(np.int64) for batch in batches]
        keys = np.concatenate(keys) if keys else np.zeros((0, 3), np.int64)
        keys = keys[np.lexsort(keys.T[::-1])]
        cut = len(keys)
        if pivot is not None:
            loss, doc_id, row = keys.T
            after = (doc_id > pivot[1]) | ((doc_id == pivot[1]) & (row > pivot[2]))
            cut -= np.count_nonzero((loss > pivot[0]) | ((loss == pivot[0]) & after))
        found = [(side, len(k), *k[(len(k) - 1) // 2]) for side, k in ((0, keys[:cut]), (1, keys[cut:])) if len(k)]
        yield pd.DataFrame(found, columns=["side", "n", *KEY], dtype="int64")

    return halves


def _up_to(key: tuple[int, int, int]):
    return F.expr("loss < {0}L OR loss = {0}L AND (doc_id < {1}L OR doc_id = {1}L AND row <= {2}L)".format(*key))


def cutoff_key(keys: DataFrame, count: int) -> tuple[int, int, int]:
    """The key at place ``count``, from 1 on, among the (loss, doc_id, row) rows of ``keys``."""
    rest, pivot = keys, None
    while True:
        found = rest.mapInPandas(_halves(pivot), "side long, n long, loss long, doc_id long, row long").collect()
        left = sum(r.n for r in found if r.side == 0)
        side = int(count > left)
        if pivot is not None:
            rest = rest.where(~_up_to(pivot) if side else _up_to(pivot))
        count -= side * left
        medians = sorted((tuple(r[2:]), r.n) for r in found if r.side == side)
        total = sum(n for _, n in medians)
        if total <= FEW_KEYS:
            return sorted(tuple(r) for r in rest.select(*KEY).collect())[count - 1]
        passed = accumulate(n for _, n in medians)
        pivot = next(key for (key, _), n in zip(medians, passed, strict=True) if 2 * n >= total)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): a draw of documents that resemble the texts of ``target``.

    Of the N documents with at least ``least_words`` words, ``percent`` * N /
    100 (rounded down) are drawn: those of the highest scores, ties to the
    smaller doc_id. ``rank`` counts them from 1 in that order and is null for
    all others. Words are runs of ASCII letters, digits and non-ASCII
    characters, lower-cased in ASCII.

    Null and empty texts have no features and weight 0. Rows without a doc_id
    are weighted but have no score and aren't drawn. Repeated rows are drawn
    each for itself. An empty target or corpus gives every bucket the gain
    that smoothing leaves. doc_ids are whole numbers. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select("doc_id", _weigh(gains)("text").alias("w")).select("doc_id", "w.*")
    scored = weighed.withColumns(
        {"score": F.col("weight") + gumbel_noise("doc_id", seed), "row": F.monotonically_increasing_id()}
    )
    scored = staged(scored, "scored")
    able = scored.where(F.expr(f"n_words >= {least_words} AND doc_id IS NOT NULL"))
    keys = able.select((-F.col("score")).alias("loss"), F.col("doc_id").cast("long"), "row")
    count = percent * able.count() // 100
    drawn = keys.where(_up_to(cutoff_key(keys, count)) if count else F.lit(False))
    ranks = numbered(drawn, KEY, "rank").select("row", "rank")
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
