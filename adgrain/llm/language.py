"""Language identification by words first, and by ever shorter character n-grams for unknown words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adgrain.sources.shared import staged

LONGEST_GRAM = 5
#: Labelled documents the frequencies are taken from: of each language those with the smallest hashes of their ids.
FIT_DOCUMENTS = 10_000
#: Words and n-grams of each length in the model. Each language in turn gives its most frequent one.
FIT_TERMS = 50_000
#: Letters of the distinct words that a task holds between texts; bounds its memory.
HELD = 2**22
UNKNOWN = "und"
#: Characters such as fractions and Roman numerals, which count as parts of words elsewhere but are no letters.
_NUMERALS = "".join(c for c in map(chr, range(128, 0x20000)) if c.isnumeric() and not c.isalpha())
_LETTERS = re.compile(rf"[^\W\d_{_NUMERALS}]+")
_WORDS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case.

    The pattern that knows all numerals is slow, so only words that hold one are cut by it.
    """
    words = _WORDS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in ([word] if word.isalpha() else _LETTERS.findall(word))]


def grams(word: str, length: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[k : k + length] for k in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """For each known term, the log frequency in each language; ``tables[0]`` holds words, ``tables[n]`` n-grams."""

    languages: list[str]
    tables: list[dict[str, list[float]]]

    def word(self, word: str) -> list[float]:
        """By language, the log frequency of a word or else the mean of its longest known n-grams."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for length in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            table = self.tables[length]
            found = [table[g] for g in grams(word, length) if g in table]
            if found:
                return [total / len(found) for total in map(sum, zip(*found, strict=True))]
        return [0.0] * len(self.languages)


def _term_counts(documents: DataFrame) -> DataFrame:
    """(size, term, lang, n): words (size 0) and their n-grams, which are cut from the counted words."""
    words = documents.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), r'\p{L}+', 0)")).alias("term"))
    words = words.groupBy("term", "lang").agg(F.count("*").alias("n"))
    marked = words.select("lang", "n", F.concat(F.lit("<"), "term", F.lit(">")).alias("marked"))
    sized = marked.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))))
    places = sized.where("size <= length(marked)").withColumn("at", F.explode(F.expr("sequence(1, length(marked) + 1 - size)")))
    pieces = places.groupBy("size", F.expr("substring(marked, at, size)").alias("term"), "lang").agg(F.sum("n").alias("n"))
    return pieces.unionByName(words.withColumn("size", F.lit(0)))


def _sampled_ids(labelled: DataFrame, limit: int) -> DataFrame:
    """(doc_id): about ``limit`` documents, as many of each language as there are or as its equal share allows."""
    counts = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (r["count"], r["lang"]))
    shares, left = {}, limit
    for k, row in enumerate(counts):
        shares[row["lang"]] = min(row["count"], max(1, left // (len(counts) - k)))
        left -= shares[row["lang"]]
    # Only the smallest hashes come to the driver: twice the share and some more, so that enough are among them.
    bounds = [(r["lang"], int(2**32 * min(1, (2 * shares[r["lang"]] + 50) / r["count"]))) for r in counts]
    spark = labelled.sparkSession
    drawn = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(2**32)).alias("hash"))
    drawn = drawn.join(F.broadcast(spark.createDataFrame(bounds, "lang string, bound long")), "lang").where("hash < bound")
    found, ids = Counter(), []
    for row in sorted(drawn.select("hash", "doc_id", "lang").distinct().collect()):
        if found[row["lang"]] < shares[row["lang"]]:
            found[row["lang"]] += 1
            ids.append((row["doc_id"],))
    return spark.createDataFrame(ids, labelled.select("doc_id").schema).distinct()


def fit_languages(documents: DataFrame, limit: int = FIT_DOCUMENTS, terms: int = FIT_TERMS) -> LanguageModel:
    """The model for documents (doc_id, text, lang), from about ``limit`` of them; nulls are left out.

    The sample is drawn within each language, so that rare ones are in the model too.
    """
    labelled = documents.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    chosen = F.broadcast(_sampled_ids(labelled, limit))
    counted = staged(_term_counts(labelled.join(chosen, "doc_id")), "terms")
    by_lang = F.collect_list(F.struct("lang", "n")).alias("by_lang")
    rank = F.row_number().over(Window.partitionBy("size", "lang").orderBy(F.desc("n"), "term"))
    by_term = counted.withColumn("rank", rank).groupBy("size", "term").agg(F.min("rank").alias("rank"), by_lang)
    tops = [by_term.where(F.col("size") == k).orderBy("rank", "term").limit(terms) for k in range(LONGEST_GRAM + 1)]
    top = reduce(DataFrame.unionAll, tops).select("size", "term", F.inline("by_lang")).toArrow().to_pandas()
    languages = sorted(top["lang"].unique())
    tables = []
    for size in range(LONGEST_GRAM + 1):
        counts = top[top["size"] == size].pivot(index="term", columns="lang", values="n")
        counts = counts.reindex(columns=languages).fillna(0) + 0.5
        tables.append(dict(zip(counts.index, np.log(counts / counts.sum()).to_numpy().tolist(), strict=True)))
    return LanguageModel(languages, tables)


class WordScores(dict):
    """The row of ``scores`` that holds a word's log frequencies; words are forgotten between texts."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.scores, self.held = model, np.zeros((2**12, len(model.languages))), 0

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.r_[self.scores, np.zeros_like(self.scores)]
        self.scores[row] = self.model.word(word)
        self.held += len(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = letter_words(text) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if self.held > HELD:
            self.clear()
            self.held = 0
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0)
        share = np.exp(total - total.max())
        return self.model.languages[int(share.argmax())], float(1 / share.sum())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each whole text and its probability.

    Texts without a letter, empty and null ones are ``und`` with score 0, as
    is every text under a model without languages. Ties go to the language
    first in the alphabet. Only ``text`` is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for batch in texts:
            yield pd.DataFrame([scores.predict(t) for t in batch], columns=["lang_pred", "score"])

    identify = F.pandas_udf(identified, "lang_pred string, score double")
    return documents.select("doc_id", identify("text").alias("r")).select("doc_id", "r.*")
