"""Removal of long lines and runs of lines that stand earlier in the corpus.

Lines are hashed. Each pair of consecutive lines is a fingerprint, or of every
few pairs only the one with the smallest hash, and so is each line that is a
passage of its own. Each fingerprint is joined with its first position in the
corpus, the match is extended both ways line by line, and the later run is
deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.words import sliding_min, window_hashes
from adgrain.sources.shared import staged

#: Consecutive lines in a fingerprint: the shortest run of short lines that is deleted.
GRAM = 2
#: Words from which on a single line is a passage and deleted by itself.
LONG_LINE = 50
#: Columns that tell a text.
KEY = ["doc_id", "text_id"]


def line_hashes(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines of a text, and the places and hashes of those that are not blank."""
    lines = text.split("\n") if text else []
    bare = [line.strip() for line in lines]
    place = np.flatnonzero([bool(b) for b in bare])
    hashes = (xxhash.xxh64_intdigest(bare[k].encode()) for k in place)
    return lines, place, np.fromiter(hashes, np.uint64, len(place))


def fingerprints(hashes: np.ndarray, long: np.ndarray, guaranteed: int) -> list[dict]:
    """The lines at the places ``long``, and winnowed pairs of lines; every run of ``guaranteed`` lines holds such a pair."""
    grams = window_hashes(hashes, GRAM)
    chosen = np.zeros(0, np.int64)
    if len(grams):
        least = sliding_min(grams, min(guaranteed - GRAM + 1, len(grams)))
        chosen = np.flatnonzero(np.isin(grams, least))
    keys = np.concatenate([window_hashes(hashes, 1)[long], grams[chosen]]).view(np.int64)
    return [{"key": k, "line": p} for k, p in zip(keys.tolist(), [*long.tolist(), *chosen.tolist()], strict=True)]


def _hashed(guaranteed: int):
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            lines, place, hashes = line_hashes(text)
            long = np.flatnonzero([len(lines[k].split()) >= LONG_LINE for k in place])
            rows.append((hashes.tobytes(), fingerprints(hashes, long, guaranteed)))
        return pd.DataFrame(rows, columns=["lines", "prints"])

    return F.pandas_udf(hashed, "lines binary, prints array<struct<key:long,line:long>>")


def _same_from(one: np.ndarray, two: np.ndarray) -> int:
    """How many first values two arrays have in common."""
    count = min(len(one), len(two))
    step = 64
    for k in range(0, count, step):
        differ = np.flatnonzero(one[k : min(k + step, count)] != two[k : min(k + step, count)])
        if len(differ):
            return k + int(differ[0])
    return count


def extended(later: np.ndarray, earlier: np.ndarray, matches: list[tuple[int, int]]) -> list[dict]:
    """The runs of ``later`` around each match (its line, the line of ``earlier``) that stand in both."""
    runs, reached = [], 0
    for here, there in sorted(matches):
        if here + GRAM <= reached:
            continue
        stop = here + _same_from(later[here:], earlier[there:])
        start = here - _same_from(later[:here][::-1], earlier[:there][::-1])
        reached = max(reached, stop)
        runs.append({"start": start, "stop": stop})
    return runs


def _extend(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for later, earlier, matches in batches:
        yield pd.Series([
            extended(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), [(m["line"], m["first_line"]) for m in found])
            for a, b, found in zip(later, earlier, matches, strict=True)
        ])


def repeated_runs(documents: DataFrame, guaranteed: int = 2) -> DataFrame:
    """(doc_id, text_id, runs): runs of non-blank lines, counted from 0, that stand earlier in the corpus.

    ``text_id`` is a hash that tells different texts of one doc_id apart.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    hashed = texts.select("doc_id", F.xxhash64("text").alias("text_id"), _hashed(guaranteed)("text").alias("h")).select(*KEY, "h.*")
    hashed = staged(hashed, "lines")
    prints = hashed.select(*KEY, F.inline("prints"))
    first = prints.groupBy("key").agg(F.min(F.struct(*KEY, "line")).alias("first"), F.count("*").alias("n"))
    first = staged(first.where("n > 1").select("key", "first"), "first-lines")
    matches = prints.join(first, "key").where("first < struct(doc_id, text_id, line)")
    match = F.struct("line", F.col("first.line").alias("first_line")).alias("match")
    matches = matches.select(*KEY, F.col("first.doc_id").alias("first_id"), F.col("first.text_id").alias("first_text"), match)
    matches = staged(matches.groupBy(*KEY, "first_id", "first_text").agg(F.collect_list("match").alias("matches")), "matches")
    lines = hashed.select(*KEY, "lines")
    earlier = lines.select(F.col("doc_id").alias("first_id"), F.col("text_id").alias("first_text"), F.col("lines").alias("earlier"))
    both = matches.join(lines, KEY).join(earlier, ["first_id", "first_text"])
    extend = F.pandas_udf(_extend, "array<struct<start:long,stop:long>>")
    runs = both.select(*KEY, extend("lines", "earlier", "matches").alias("runs"))
    return runs.groupBy(*KEY).agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, runs, strict=True):
        if gone is None:
            rows.append((text, text.count("\n") + 1 if text else 0, 0))
            continue
        lines, place, _ = line_hashes(text)
        kept = np.ones(len(lines), bool)
        for run in gone:
            kept[place[run["start"] : run["stop"]]] = False
        left = "\n".join(line for line, keep in zip(lines, kept.tolist(), strict=True) if keep)
        rows.append((left, len(lines), len(lines) - int(kept.sum())))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed_lines"])


def remove_repeated_lines(documents: DataFrame, guaranteed: int = 2) -> DataFrame:
    """``documents`` without long lines and runs of lines that stand earlier, and the columns n_lines and n_removed_lines.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one. Every run of at least ``guaranteed`` lines that stands earlier
    is found, and every single line of at least 50 words; what is deleted is
    the run around each fingerprint, as far as it agrees with the
    fingerprint's first position in the corpus. Lines are compared without
    white space at their ends, and blank lines are passed over and kept.

    Shorter lines that are repeated without a neighbour stay. Null and empty texts stay as they are,
    as do rows without a doc_id. Repeated rows lose the same lines. Different
    texts under one doc_id are taken one after the other. Input columns named
    like the two new ones are replaced.
    """
    marked = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.struct(*documents.columns).alias("row"))
    marked = marked.join(repeated_runs(documents, guaranteed), KEY, "left")
    # Taken as non-deterministic, the texts are cut once even where a filter follows.
    cut = F.pandas_udf(_cut, "text string, n_lines long, n_removed_lines long").asNondeterministic()
    marked = marked.select("row", cut("row.text", "runs").alias("cut"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed_lines")]
    return marked.select(*kept, "cut.*")
