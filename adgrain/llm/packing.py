"""Packing of tokenised documents into sequences of one length.

Each task packs the documents it reads. Whole sequences are cut from a
document first. Its rest goes into the partly filled sequence whose fill level
keeps the sum of squares of the level counts smallest, so that no level piles
up and later rests find a partner.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adgrain.llm.words import Remembered

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Partly filled sequences a task holds before it joins them into full ones.
OPEN_SEQUENCES = 2_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Tokens:
    """Little-endian unsigned 32-bit token ids of texts, by a byte-level BPE rank file.

    Between a character that is no white space and a space that is followed
    by another such character, the split pattern always ends a token. Texts
    without doubled white space can thus be encoded word by word, and each
    distinct word once.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Knows nothing of this object: in a cycle, ranks and words would outlive the task that used them.
        self.encode = lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()
        self.words = Remembered(self.encode)

    def of(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and all(w and not w[0].isspace() and not w[-1].isspace() for w in [first, *rest]):
            return self.words[first] + b"".join(map(self.words.__getitem__, [f" {w}" for w in rest]))
        return self.encode(text)


class Packer:
    """Places pieces of documents into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)  # partly filled sequences by fill level
        self.open: list[list[list[tuple]]] = [[] for _ in range(capacity)]
        self.done: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        tokens = len(ids) // 4
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            self._finish([(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], tokens)])
        if whole < tokens:
            self._place((doc_id, whole, ids[4 * whole :], tokens))
        if self.counts.sum() >= OPEN_SEQUENCES:
            self.join_open()

    def _place(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        levels = np.flatnonzero(self.counts[: self.capacity - size + 1])
        # Change of the sum of squares, halved: level h loses a sequence and level h + size gains one.
        after = np.where(levels + size < self.capacity, self.counts[levels + size] + 0.5, 0)
        change = after - (self.counts[levels] - 0.5)
        level = 0
        if len(levels) and change.min() <= self.counts[size] + 0.5:
            level = int(levels[np.flatnonzero(change == change.min())[-1]])
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.capacity:
            self._finish(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.done.append((doc_id, start, len(ids) // 4, ids, tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def join_open(self, last: bool = False) -> None:
        """Cut the partly filled sequences anew into full ones. The remainder stays
        open or, at the ``last`` call, fills sequences of powers of two."""
        pieces = [p for level in self.open for sequence in level for p in sequence]
        self.open = [[] for _ in range(self.capacity)]
        self.counts[:] = 0
        left = sum(len(p[2]) // 4 for p in pieces)
        sequence, room = [], 0
        while pieces:
            if not room:
                room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1) if last else left
                target = room
            doc_id, start, ids, tokens = pieces.pop()
            taken = min(room, len(ids) // 4)
            sequence.append((doc_id, start, ids[: 4 * taken], tokens))
            if 4 * taken < len(ids):
                pieces.append((doc_id, start + taken, ids[4 * taken :], tokens))
            room, left = room - taken, left - taken
            if not room:
                if last or target == self.capacity:
                    self._finish(sequence)
                else:
                    self.open[target].append(sequence)
                    self.counts[target] += 1
                sequence = []

    def take(self) -> pd.DataFrame:
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        done, self.done = pd.DataFrame(self.done, columns=columns), []
        return done.astype({"doc_id": "Int64"})


def pack(documents: DataFrame, rank_file: str | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of tokenised documents, placed in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A document
    is its token ids followed by ``end_id``; null and empty texts are that id
    alone. Documents are cut where it saves padding, and each token lies in
    exactly one piece. Every sequence holds ``capacity`` tokens, but for the
    last few of each task, which hold powers of two; so no padding is needed.
    Repeated rows are packed each. Other columns are not read.

    ``rank_file`` holds the token ranks of a byte-level BPE and must be
    readable on every executor; by default it is ``byte_bpe_50k.tiktoken`` in
    the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(rank_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                packer.add(doc_id, (tokens.of(text) if text else b"") + end)
            yield packer.take()
        packer.join_open(last=True)
        yield packer.take()

    return documents.select("doc_id", "text").mapInPandas(packed, PIECES)
