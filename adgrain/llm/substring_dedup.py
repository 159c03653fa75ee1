"""Removal of long word sequences that an earlier document already holds.

Windows are compared level by level. Short windows are looked up first; only
where one occurs in several documents is the text around it compared at about
twice the length, and so on up to the full window. Below the full length one
window of each full-length stretch is enough to rule the stretch out: the one
with the smallest hash, which every copy of the stretch picks as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.words import WordHashes, covered, sliding_min, split_words, window_hashes
from adgrain.sources.shared import staged

#: Shorter windows than this occur by chance and rule little out.
SHORTEST = 10


def levels(window: int) -> list[int]:
    """Window lengths from the first level to ``window``, each at most twice the one before."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def stretch_keys(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each run of ``window`` words, the smallest hash of the ``length``-word windows in it."""
    return sliding_min(window_hashes(hashes, length), window - length + 1).view(np.int64)


def _text_keys(length: int, window: int):
    @F.pandas_udf("array<long>")
    def keys(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordHashes()
        for batch in texts:
            yield pd.Series([np.unique(stretch_keys(words.of(split_words(t)), length, window)) for t in batch])

    return keys


def _region_keys(length: int, window: int):
    @F.pandas_udf("array<long>")
    def keys(regions: pd.Series) -> pd.Series:
        return pd.Series([np.unique(stretch_keys(np.frombuffer(r, np.uint64), length, window)) for r in regions])

    return keys


def _cut(hashes: np.ndarray, length: int, window: int, shared: np.ndarray) -> list[bytes]:
    """The parts of a word sequence in which every full window still has a shared key."""
    alive = np.isin(stretch_keys(hashes, length, window), shared)
    edges = np.flatnonzero(np.diff(np.r_[False, alive, False]))
    return [hashes[a : b + window - 1].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _text_regions(length: int, window: int):
    @F.pandas_udf("array<binary>")
    def regions(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = WordHashes()
        for texts, shared in batches:
            yield pd.Series([_cut(words.of(split_words(t)), length, window, s) for t, s in zip(texts, shared, strict=True)])

    return regions


def _region_regions(length: int, window: int):
    @F.pandas_udf("array<binary>")
    def regions(old: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([_cut(np.frombuffer(r, np.uint64), length, window, s) for r, s in zip(old, shared, strict=True)])

    return regions


def _shared_keys(keys: DataFrame) -> DataFrame:
    """(key, first): keys of more than one document, with the smallest doc_id."""
    seen = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return staged(seen.where("first < last").select("key", "first"), "shared-windows")


def _by_document(keys: DataFrame) -> DataFrame:
    return keys.groupBy("doc_id").agg(F.collect_set("key").alias("shared_keys"))


def repeated_windows(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, shared_keys): hashes of the windows of each document that an earlier one holds."""
    source = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    column, keys_of, regions_of = "text", _text_keys, _text_regions
    for length in levels(window):
        keys = staged(source.select("doc_id", F.explode(keys_of(length, window)(column)).alias("key")), "windows")
        hits = keys.join(_shared_keys(keys), "key")
        if length == window:
            return _by_document(hits.where("first < doc_id"))
        regions = regions_of(length, window)(column, "shared_keys")
        source = staged(
            source.join(_by_document(hits), "doc_id").select("doc_id", F.explode(regions).alias("region")), "candidates"
        )
        column, keys_of, regions_of = "region", _region_keys, _region_regions


def _without_repeats(window: int):
    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts, shared in batches:
            rows = []
            for text, keys in zip(texts, shared, strict=True):
                words = split_words(text)
                kept = words
                if keys is not None and len(words) >= window:
                    starts = np.isin(window_hashes(hashes.of(words), window).view(np.int64), keys)
                    gone = covered(starts, window, len(words))
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return remove


def remove_repeated_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text), one row per document.

    A word goes if it lies in ``window`` consecutive words that also stand in
    a document with a smaller doc_id. Words are the stretches between ASCII
    white space, and the kept ones are joined by one space. Windows are judged
    on the input, so what is removed from one document still counts for later
    ones. Null and empty texts have no words. Rows without a doc_id lose
    nothing and count for no other row; rows that share a doc_id do not count
    as earlier than one another. Other columns are not read.

    Windows are equal if their 64-bit hashes are: over n windows in doubt, a
    window is taken for another one by chance once in 2**64 / n.
    """
    marked = documents.select("doc_id", "text").join(repeated_windows(documents, window), "doc_id", "left")
    result = marked.select("doc_id", _without_repeats(window)("text", "shared_keys").alias("r"))
    return result.select("doc_id", "r.*")
