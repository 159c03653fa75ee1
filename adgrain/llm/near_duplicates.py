"""Groups of near-duplicate documents by HyperMinHash sketches.

A document is its set of five-word shingles. Its sketch keeps, for each
bucket, the smallest hash of the set in short form: the number of leading
zeros and the first bits after them. Every shingle enters every bucket under
the bucket's own hash, so short documents leave no bucket empty. Documents
that agree on a band of the sketch may be similar; their sketches are compared
first, and what remains is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adgrain.llm.components import connected_components
from adgrain.llm.words import WordHashes, split_words, window_hashes
from adgrain.sources.shared import staged

SHINGLE_WORDS = 5
MANTISSA_BITS = 10
#: Two sets of similarity 0.75 agree on none of 32 bands of 4 registers once in 190,000 times.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Standard errors by which an estimate may fall short before a pair is given up without a look at its sets.
DOUBT = 5
#: Bytes of shingles compared at a time.
BLOCK_BYTES = 32_000_000
#: Documents compared at a time.
BLOCK_DOCUMENTS = 2_000
#: Bits of the filter that holds back texts without candidates, 16 MB at any size of the corpus.
FILTER_BITS = 2**27

_seeds = np.random.default_rng(5).integers(0, 2**63, (2, REGISTERS, 1)).astype(np.uint64)
FACTORS, OFFSETS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]


def shingles(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; shorter texts are one shingle as a whole."""
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), length) + np.uint64(SHINGLE_WORDS - length))


def text_shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The shingles of a text with its ASCII letters lower-cased."""
    return shingles(split_words(text and text.encode().lower().decode()), hashes)


def sketch(values: np.ndarray) -> np.ndarray:
    """16-bit registers of a non-empty set: leading zeros of each bucket's smallest hash, then its next bits."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for k in range(0, len(values), 512):
        np.minimum(least, (values[k : k + 512] * FACTORS + OFFSETS).min(axis=1), out=least)
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.clip(1086 - (bits >> np.uint64(52)).astype(np.int64), 0, 63)
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)).astype(np.int64) & (2**MANTISSA_BITS - 1)
    return (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)


def register_chances(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, the chance of each number of leading zeros in a register."""
    zeros, sizes = np.arange(64), np.asarray(sizes)[:, None]
    return (1 - 0.5 ** (zeros + 1)) ** sizes - (1 - 0.5**zeros) ** sizes


def estimated_similarity(sketches: np.ndarray, chances: np.ndarray, one: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each sketched set to ``one``, corrected for registers that agree by chance."""
    by_chance = chances @ chance / 2**MANTISSA_BITS
    return ((sketches == one).mean(axis=1) - by_chance) / (1 - by_chance)


def _sketched(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in texts:
        rows = []
        for text in batch:
            values = text_shingles(text, hashes)
            found = (xxhash.xxh3_128_digest(values.tobytes()), sketch(values).tobytes()) if len(values) else (None, None)
            rows.append((len(values), *found))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch"])


def _candidates(classes: DataFrame) -> DataFrame:
    """(class_id, cluster): classes that agree on a band, directly or through others."""
    band = F.expr(f"substring(sketch, band * {2 * BAND_REGISTERS} + 1, {2 * BAND_REGISTERS})")
    bands = classes.select("class_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    bands = bands.select("class_id", F.xxhash64("band", band).alias("key"))
    shared = bands.groupBy("key").agg(F.min("class_id").alias("other"), F.max("class_id").alias("last"))
    shared = staged(shared.where("other < last").select("key", "other"), "bands")
    links = bands.join(shared, "key").select(F.col("class_id").alias("node"), "other")
    return connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias("cluster"))


def _linked(similarity: float):
    slack = DOUBT * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def links(group: pd.DataFrame) -> pd.DataFrame:
        """One link less than there are documents, for each set of documents linked with one another."""
        group = group.sort_values("class_id", ignore_index=True)
        ids, block, hashes = group["class_id"].to_numpy(), group["block"].to_numpy(), WordHashes()
        sets = [text_shingles(text, hashes) for text in group["text"]]
        sizes, sketches = np.array([len(s) for s in sets]), np.stack([sketch(s) for s in sets])
        chances = register_chances(sizes)
        both = group["one"].iloc[0] != group["two"].iloc[0]
        root, found, centre = np.arange(len(ids)), [], 0

        def link(j: int, k: int) -> bool:
            common = len(np.intersect1d(sets[j], sets[k], assume_unique=True))
            if not common or common < similarity * (sizes[j] + sizes[k] - common):
                return False
            root[root == max(root[j], root[k])] = min(root[j], root[k])
            found.append((ids[k], ids[j]))
            return True

        for k in range(1, len(ids)):
            # The set that the last ones were linked with often settles the next one too.
            link(centre, k)
            open_ = np.flatnonzero((root[:k] != root[k]) & (~both | (block[:k] != block[k])))
            open_ = open_[np.minimum(sizes[open_], sizes[k]) >= similarity * np.maximum(sizes[open_], sizes[k])]
            if not len(open_):
                continue
            likely = estimated_similarity(sketches[open_], chances[open_], sketches[k], chances[k])
            order = np.argsort(-likely, kind="stable")
            for j in open_[order[: np.count_nonzero(likely >= similarity - slack)]]:
                if root[j] != root[k] and link(j, k):
                    centre = j
        return pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return links


def _possible_members(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without most of those whose class_id is not in ``ids``; none of the others is lost.

    A bit is set for the hash of each id, so texts that are compared with
    nothing don't have to be shuffled. With very many ids the filter lets more
    texts through, which costs a shuffle but changes no result.
    """
    slot = F.pmod(F.xxhash64("class_id"), F.lit(FILTER_BITS))
    bits = ids.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(class_id), {FILTER_BITS}) % 64 AS int))").alias("bit"))
    set_ = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    filter_ = np.zeros(FILTER_BITS // 64, np.int64)
    filter_[set_["word"].to_numpy(np.int64)] = set_["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(filter_)

    @F.pandas_udf("boolean")
    def possible(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return documents.where(possible(slot))


def similar_classes(documents: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """(node, other): links that join all classes connected by pairs of at least ``similarity``.

    The members of a cluster are compared in blocks of bounded size, each
    block with itself and with every other one, so a large cluster is spread
    over many tasks. Blocks are dealt before the texts are joined, and texts
    travel instead of their shingles, which take several times the space.
    """
    clusters = staged(_candidates(classes).join(classes.select("class_id", "n_shingles"), "class_id"), "clusters")
    blocks = F.greatest(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks")
    dealt = clusters.join(clusters.groupBy("cluster").agg(blocks), "cluster")
    dealt = dealt.select("class_id", "cluster", "blocks", F.pmod(F.xxhash64("class_id"), "blocks").alias("block"))
    texts = documents.select(F.col("doc_id").alias("class_id"), "text").where("text IS NOT NULL")
    members = _possible_members(texts, clusters).join(dealt, "class_id").groupBy("class_id", "cluster", "block", "blocks").agg(F.max("text").alias("text"))
    pairs = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")}).drop("with", "blocks")
    # Written, so that no task holds the texts of a block while it joins links.
    return staged(pairs.groupBy("cluster", "one", "two").applyInPandas(_linked(similarity), "node long, other long"), "links")


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per document.

    Documents are linked if their sets of distinct five-word shingles have a
    Jaccard similarity of at least ``similarity``; ASCII letters are
    lower-cased and words are the stretches between ASCII white space. A text
    of one to four words is one shingle as a whole. Sketches decide which sets
    are compared; a pair of similarity exactly 0.75 is missed once in 190,000
    times, more similar ones less often. ``component_id`` is the
    smallest doc_id that links lead to, and ``kept`` marks that document.

    Documents without words are linked with nothing and kept. Rows without a
    doc_id are kept, with a null component_id, and link nothing. Repeated rows
    are in one group and flagged alike; of different texts under one doc_id,
    the last in order is compared with others. Other columns are not read.
    """
    sketch_text = F.pandas_udf(_sketched, "n_shingles long, set_key binary, sketch binary")
    sketched = documents.select("doc_id", sketch_text("text").alias("s")).select("doc_id", "s.*")
    sketched = staged(sketched, "sketches")
    sets = sketched.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
    firsts = [F.first(c).alias(c) for c in ("n_shingles", "sketch")]
    classes = staged(sets.agg(F.min("doc_id").alias("class_id"), *firsts), "classes")
    linked = connected_components(similar_classes(documents, classes, similarity))
    linked = linked.select(F.col("node").alias("class_id"), "component")
    grouped = classes.select("set_key", "class_id").join(linked, "class_id", "left")
    grouped = staged(grouped.select("set_key", F.coalesce("component", "class_id").alias("component")), "groups")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    result = sketched.drop("sketch").join(grouped, "set_key", "left").withColumn("component_id", component)
    return result.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")
    )
