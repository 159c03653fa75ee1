"""Search for benchmark texts in training documents with suffix arrays.

Each batch of documents a task reads is one shard. The shard's words are
sorted as a suffix array, and the suffixes of all benchmark items are looked
up in it by binary search. Benchmark items are handed to the tasks in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.words import window_hashes
from adgrain.sources.shared import staged

#: Bytes that are no part of a word: ASCII without digits and letters.
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of benchmark text handed to the tasks at a time.
BLOCK_CHARS = 20_000_000
#: Characters of documents sorted at a time, give or take a document.
SHARD_CHARS = 10_000_000

MATCH = "struct<item_id:string,start:long,length:long>"


def benchmark_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode().lower().translate(_TO_SPACE).split() if text else []


class Items:
    """A block of benchmark items as word numbers, and the suffixes to look up."""

    def __init__(self, rows: list[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids, items, starts, depths, owners = [], [], [], [], []
        begin = 0
        for item_id, text in rows:
            words = benchmark_words(text)
            if not words:
                continue
            number = self.vocabulary
            items.append([number.setdefault(w, len(number) + 1) for w in words] + [0])
            depth = min(window, len(words))
            count = len(words) - depth + 1
            starts.append(np.arange(begin, begin + count))
            depths.append(np.full(count, depth))
            owners.append(np.full(count, len(self.item_ids)))
            self.item_ids.append(item_id)
            begin += len(words) + 1
        self.words = np.array([w for item in items for w in item] + [0] * window, np.int32)
        self.window = window
        starts, depths, owners = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, depths, owners))
        self.shortest = int(depths.min()) if len(starts) else 0
        self._keep_distinct(starts, depths, owners)

    def _keep_distinct(self, starts: np.ndarray, depths: np.ndarray, owners: np.ndarray) -> None:
        """Windows of the same words are looked up once; ``owners`` lists the items of each, window after window."""
        hashes = np.zeros(len(starts), np.uint64)
        for depth in np.unique(depths):
            found = window_hashes(self.words.astype(np.uint64), int(depth))
            hashes[depths == depth] = found[starts[depths == depth]]
        order = np.lexsort((owners, hashes, depths))
        starts, depths, owners, hashes = starts[order], depths[order], owners[order], hashes[order]
        same = (np.diff(hashes) == 0) & (np.diff(depths) == 0)
        for k in range(self.window):
            same &= (self.words[starts[1:] + k] == self.words[starts[:-1] + k]) | (k >= depths[1:])
        new = np.r_[True, ~same][: len(starts)]
        listed = new | np.r_[True, np.diff(owners) != 0][: len(starts)]
        self.starts, self.depths, self.owners = starts[new], depths[new], owners[listed]
        self.first_owner = np.r_[np.searchsorted(np.flatnonzero(listed), np.flatnonzero(new)), len(self.owners)]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the next ``depth`` or more words, by doubling ranks."""
    rank, size = words.astype(np.int64), 1
    while size < depth:
        following = np.r_[rank[size:], np.zeros(min(size, len(rank)), np.int64)]
        rank = np.unique(rank * (int(following.max(initial=0)) + 1) + following, return_inverse=True)[1] + 1
        size *= 2
    return np.argsort(rank, kind="stable")


def _bound(words: np.ndarray, order: np.ndarray, items: Items, after: bool) -> np.ndarray:
    """For each suffix of the items, how many suffixes of the shard sort before it (``after``: or begin with it)."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        below, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
        for k in range(items.window):
            ours, theirs = words[at + k], items.words[items.starts + k]
            used = equal & (k < items.depths)
            below |= used & (ours < theirs)
            equal &= ~used | (ours == theirs)
        right = below | (equal & after)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def shard_matches(texts: list[np.ndarray], items: Items) -> list[list[tuple[int, int, int]]]:
    """Per text (as word numbers, 0 for words of no item), its longest matches with each item: (item, first word, words)."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    stream = np.concatenate([np.r_[t, 0] for t in texts]) if texts else np.zeros(0, np.int64)
    # A match holds words of the items alone, so shorter stretches of them can't hold one.
    edges = np.flatnonzero(np.diff(np.r_[False, stream > 0, False]))
    long_ = edges[1::2] - edges[::2] >= items.shortest
    edges = np.column_stack([edges[::2], edges[1::2]])[long_]
    if not len(edges):
        return found
    place = np.concatenate([np.arange(a, b + 1) for a, b in edges])
    words = np.r_[stream[place], np.zeros(items.window, np.int64)]
    order = suffix_array(words[: len(place)], items.window)
    first, last = _bound(words, order, items, False), _bound(words, order, items, True)
    hits = last - first
    if not hits.any():
        return found
    window = np.repeat(np.arange(len(hits)), hits)
    at = place[order[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(first, hits)]]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(offsets, at, "right") - 1
    # First per window, so that a window repeated over and over is one stretch before its items are listed.
    window, text, begin, end = stretches(window, text, at, at + items.depths[window])
    count = items.first_owner[window + 1] - items.first_owner[window]
    item = items.owners[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - items.first_owner[window], count)]
    item, text, begin, end = stretches(item, *(np.repeat(x, count) for x in (text, begin, end)))
    for t, i, start, stop in zip(text.tolist(), item.tolist(), begin.tolist(), end.tolist(), strict=True):
        found[t].append((i, start - int(offsets[t]), stop - start))
    return found


def stretches(one: np.ndarray, two: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins overlapping and adjoining intervals that agree in ``one`` and ``two``."""
    order = np.lexsort((begin, two, one))
    one, two, begin, end = one[order], two[order], begin[order], end[order]
    group = np.cumsum(np.r_[False, (np.diff(one) != 0) | (np.diff(two) != 0)][: len(one)])
    apart = group * (int(end.max(initial=0)) + 2)
    reached = np.maximum.accumulate(end + apart)
    first = np.flatnonzero(np.r_[True, (begin + apart)[1:] > reached[:-1]][: len(one)])
    last = np.r_[first[1:], len(one)][: len(first)] - 1
    return one[first], two[first], begin[first], (reached - apart)[last]


def _shards(texts: pd.Series) -> Iterator[list[str | None]]:
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text or "")
        if size >= SHARD_CHARS:
            yield shard
            shard, size = [], 0
    yield shard


def _search(rows: Broadcast, window: int):
    @F.pandas_udf(f"n_words long, matches array<{MATCH}>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        items = Items(rows.value, window)
        number = items.vocabulary.get
        for batch in batches:
            counts, matches = [], []
            for shard in _shards(batch):
                texts = []
                for words in map(benchmark_words, shard):
                    texts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
                counts += map(len, texts)
                for found in shard_matches(texts, items):
                    matches.append([{"item_id": items.item_ids[i], "start": s, "length": n} for i, s, n in found])
            yield pd.DataFrame({"n_words": counts, "matches": matches})

    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // BLOCK_CHARS) or 1
    for k in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, matches): the longest verbatim matches of benchmark items in each document.

    A match is the longest stretch of a document that runs of ``window`` words
    of the item (or the whole item, if it is shorter) cover without a gap,
    with ASCII letters lower-cased and other ASCII characters but digits taken
    as gaps between words. ``start``
    counts words from 0. Null and empty texts have no words, and items without
    words match nothing. Other columns are not read. Benchmarks of more than
    ``BLOCK_CHARS`` characters are searched in blocks, each over all
    documents. Each row is judged by itself, also where doc_ids repeat.
    """
    context = documents.sparkSession.sparkContext
    searches = [_search(context.broadcast(rows), window) for rows in _blocks(benchmark)]
    if len(searches) == 1:
        return documents.select("doc_id", searches[0]("text").alias("r")).select("doc_id", "r.*")
    # Numbered rows are written once, so that every search sees the same numbers.
    numbered = staged(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered")
    found = [numbered.select("row", "doc_id", search("text").alias("r")).select("row", "doc_id", "r.*") for search in searches]
    matches = F.flatten(F.collect_list("matches")).alias("matches")
    together = reduce(DataFrame.unionAll, found).groupBy("row")
    return together.agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), matches).drop("row")


def words_hit(matches: str = "matches"):
    """The number of words that lie in some match."""
    return F.expr(f"""aggregate(array_sort(transform({matches}, m -> struct(m.start AS start, m.start + m.length AS stop))),
        struct(0L AS stop, 0L AS n),
        (a, m) -> struct(greatest(a.stop, m.stop) AS stop, a.n + greatest(0L, m.stop - greatest(a.stop, m.start)) AS n),
        a -> a.n)""")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` whose text holds no match of a benchmark item (see ``benchmark_matches``)."""
    context = documents.sparkSession.sparkContext
    for rows in _blocks(benchmark):
        search = _search(context.broadcast(rows), window)
        documents = documents.where(F.size(search("text")["matches"]) == 0)
    return documents
