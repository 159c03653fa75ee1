"""Ordinal quality classifier: one weight vector over hashed text features, ordered thresholds between grades."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.words import Remembered
from adgrain.sources.shared import staged

BUCKETS = 2**21
#: Rated documents the model is fitted on: those with the smallest hashes of their ids.
FIT_DOCUMENTS = 20_000
#: Features of these documents together. Where they have more, those with the largest hashes are left out.
FIT_FEATURES = 20_000_000
#: Documents of average grade added to those of each feature before it is judged. Cross-validation chooses among these.
ADDED = (3, 10, 30)
#: Rated documents that take part in that choice.
CHOICE_DOCUMENTS = 3_000
#: Leaning below which a feature gets no weight.
LEAST_LEANING = 0.02
#: Features handled at once while fitting; keeps what is computed for each of them small.
PIECE = 2**20
#: Letters that words of one stem share.
STEM = 4
_PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


KINDS = ("lower", "title", "upper", "digit", "mark")


def _bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature.encode()) % BUCKETS


def _kind(part: str) -> int:
    if not part[0].isalpha():
        return 3 if part[0].isdigit() else 4
    return 2 if part.isupper() and len(part) > 1 else int(part[0].isupper())


def _packed(part: str) -> int:
    """The buckets of a word and of its stem, and its kind, in one number."""
    word = part.lower()
    return (_kind(part) * BUCKETS + _bucket(f"{word[:STEM]}-")) * BUCKETS + _bucket(word)


class Features:
    """Hashed features of texts: which words, stems and marks occur, and how common some habits are."""

    def __init__(self):
        self.parts = Remembered(_packed)

    def of(self, text: str | None) -> np.ndarray:
        """Distinct feature numbers. The share of each habit counts in eighths."""
        parts = _PARTS.findall(text or "")
        if not parts:
            return np.array([_bucket("(empty)")])
        counts = Counter(parts)
        packed = np.fromiter(map(self.parts.__getitem__, counts), np.int64, len(counts))
        kinds = np.bincount(packed // BUCKETS**2, np.fromiter(counts.values(), np.int64, len(counts)), len(KINDS))
        habits = dict(zip(KINDS, kinds.astype(int).tolist(), strict=True))
        habits |= {"again": sum(map(eq, parts, parts[1:])), "distinct": len(counts)}
        graded = [_bucket(f"({name} {-(-8 * n // len(parts))})") for name, n in habits.items()]
        return np.unique(np.r_[packed % BUCKETS, packed // BUCKETS % BUCKETS, graded])


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with one score for all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum(dtype=float) for f in features])

    def tails(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - score[:, None], -50, 50)))


def added_up(values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """``size`` sums: ``values[source[i]]`` is added to number ``target[i]``."""
    total = np.zeros(size)
    for at in range(0, len(source), PIECE):
        total += np.bincount(target[at : at + PIECE], values[source[at : at + PIECE]], size)
    return total


def leaning(column: np.ndarray, row: np.ndarray, grades: np.ndarray, added: float) -> np.ndarray:
    """By feature, how far the mean grade of its documents and ``added`` average ones lies from that of all, squared."""
    count = added_up(np.ones(len(grades)), row, column, BUCKETS)
    total = added_up(grades - grades.mean(), row, column, BUCKETS)
    return (total / (count + added) / max(grades.std(), 1e-9)) ** 2


def fit_ordinal(
    features: list[np.ndarray], grades: np.ndarray, top: int, added: float, steps: int = 200, decay: float = 1e-4
) -> OrdinalModel:
    """Penalised likelihood for the cumulative logit model of grades 0 to ``top``, by Adam over all rows at once.

    Features count by their leaning, so that the penalty holds back rare and
    indifferent ones.
    """
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    column, row = np.concatenate(features), np.repeat(np.arange(len(features), dtype=np.int32), sizes)
    lean = leaning(column, row, grades, added)
    used = lean >= LEAST_LEANING
    keep = used[column]
    column, row = column[keep], row[keep]
    column, size = (np.cumsum(used, dtype=np.int32) - 1)[column], lean[used]
    # The first threshold is free and each further one lies above the last by exp(gap).
    theta = np.zeros(int(used.sum()) + top)
    first = second = np.zeros_like(theta)
    over = grades[:, None] > np.arange(top)[None]
    split = lambda t: (t[:-top], np.cumsum(np.r_[t[-top], np.exp(t[len(t) - top + 1 :])]))
    for step in range(1, steps + 1):
        weights, thresholds = split(theta)
        score = added_up(weights * size, column, row, len(features))
        tails = np.c_[np.ones(len(features)), OrdinalModel(weights, thresholds).tails(score), np.zeros(len(features))]
        slope = tails * (1 - tails)
        at = np.arange(len(features))
        chance = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = np.zeros((len(features), top + 2))
        by_threshold[at, grades] -= slope[at, grades] / chance
        by_threshold[at, grades + 1] += slope[at, grades + 1] / chance
        per_threshold = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(per_threshold[::-1])[::-1]
        by_weight = added_up(by_score, row, column, len(weights)) * size / len(features) - decay * weights
        up = np.r_[by_weight, later[0], later[1:] * np.exp(theta[len(theta) - top + 1 :])]
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up * up
        theta = theta + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights, thresholds = split(theta)
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights * size
    return OrdinalModel(full, thresholds)


def surprise(model: OrdinalModel, features: list[np.ndarray], grades: np.ndarray) -> float:
    """The sum of -log P(grade) over the documents."""
    tails = model.tails(model.scores(features))
    tails = np.c_[np.ones(len(features)), tails, np.zeros(len(features))]
    at = np.arange(len(features))
    return -np.log(np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)).sum()


def fit_shrunk(features: list[np.ndarray], grades: np.ndarray, folds: int = 3) -> OrdinalModel:
    """The model with that shrinkage of rare features under which left-out documents surprise least."""
    top, some = int(grades.max(initial=1)), min(len(features), CHOICE_DOCUMENTS)
    fold = np.arange(some) % folds

    def left_out(added: float) -> float:
        total = 0.0
        for k in range(min(folds, some) if some > 1 else 0):
            rest, out = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit_ordinal([features[i] for i in rest], grades[rest], top, added, steps=100)
            total += surprise(model, [features[i] for i in out], grades[out])
        return total

    return fit_ordinal(features, grades, top, min(ADDED, key=left_out))


def fit_quality(
    documents: DataFrame, ratings: DataFrame, limit: int = FIT_DOCUMENTS, most_features: int = FIT_FEATURES
) -> OrdinalModel:
    """The model for ``ratings`` (doc_id, grade from 0 up), fitted on at most ``limit`` rated documents.

    The documents are those with the smallest hashes of their ids, and only as
    many as have ``most_features`` together, since one machine fits the model. Ratings
    with a null are left out, and without any rating every document gets
    the top grade. How much rare features are held back is chosen by
    cross-validation among the same documents.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(limit))

    def featured(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for batch in texts:
            yield pd.Series([features.of(t).astype("<i4").tobytes() for t in batch])

    numbers = F.pandas_udf(featured, "binary")
    rows = documents.select("doc_id", "text").join(sample, "doc_id")
    rows = staged(rows.select(F.xxhash64("doc_id").alias("hash"), "grade", numbers("text").alias("features")), "rated")
    sizes = sorted(rows.select("hash", F.expr("length(features) div 4")).collect())
    fitting = np.searchsorted(np.cumsum([n for _, n in sizes]), most_features, "right")
    if fitting < len(sizes):
        rows = rows.where(F.col("hash") < sizes[fitting][0])
    rows = sorted(rows.collect())
    if not rows:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.array([-50.0]))
    grades = np.array([r[1] for r in rows])
    return fit_shrunk([np.frombuffer(r[2], "<i4") for r in rows], grades)


def grade_documents(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``documents`` with expected_grade and top_grade_chance, the probability of the highest grade.

    Whole texts are read; null and empty ones share one feature of their own.
    Input columns named like the two new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def graded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in texts:
            tails = shared.value.tails(shared.value.scores([features.of(t) for t in batch]))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_grade_chance": tails[:, -1]})

    # Taken as non-deterministic, the texts are graded once even where a filter follows.
    grade = F.pandas_udf(graded, "expected_grade double, top_grade_chance double").asNondeterministic()
    rows = documents.select(F.struct(*documents.columns).alias("row"), grade("text").alias("grade"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("expected_grade", "top_grade_chance")]
    return rows.select(*kept, "grade.*")
