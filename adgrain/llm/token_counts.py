"""Token counts under a unigram vocabulary, with the forward scores of shared prefixes computed once."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of the distinct words that a task holds at a time; bounds its memory.
HELD = 2**23


class Vocabulary:
    """Pieces with their unigram scores. Characters of no piece cost one token per byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.missing = min(scores.values(), default=0.0) - 10.0

    @classmethod
    def of_file(cls, path: str, uses: dict[int, int]) -> Vocabulary:
        """The pieces of a sentencepiece model. Their scores are the logs of their shares of ``uses``, by piece id.

        Each piece counts as used once more than stated, so that unused ones can still be chosen.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)
        pieces = {k: model.id_to_piece(k) for k in range(model.vocab_size()) if not special(k)}
        total = sum(uses.get(k, 0) + 1 for k in pieces)
        return cls({piece: float(np.log((uses.get(k, 0) + 1) / total)) for k, piece in pieces.items()})

    def counts(self, words: list[str]) -> dict[str, int]:
        """Tokens in the best segmentation of each distinct word.

        Sorted words are a walk through their trie: going on to the next word,
        the scores up to the shared prefix still stand on the path.
        """
        best, tokens, found, before = [0.0], [0], {}, ""
        get, longest = self.scores.get, self.longest
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = best[end - 1] + self.missing, tokens[end - 1] + len(word[end - 1].encode())
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            found[word], before = tokens[-1], word
        return found


def piece_uses(documents: DataFrame, model_file: str) -> dict[int, int]:
    """How often the tokenizer uses each of its pieces in the words of all ``documents``, by piece id.

    Each task cuts its distinct words once and adds up their pieces, so that
    at most one row per task and piece is shuffled. Unused pieces are left out.
    """

    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        uses, words, held = np.zeros(model.vocab_size(), np.int64), Counter(), 0

        def add():
            given = list(words.items())
            for first in range(0, len(given), 50_000):
                part = given[first : first + 50_000]
                cut = model.encode([w for w, _ in part], num_threads=1)
                times = np.repeat([n for _, n in part], [len(ids) for ids in cut])
                np.add.at(uses, np.fromiter(chain.from_iterable(cut), np.int64), times)
            words.clear()

        for batch in batches:
            for text in batch["text"].dropna():
                words.update(text.split())
                held += len(text)
                if held > HELD:
                    add()
                    held = 0
        add()
        found = np.flatnonzero(uses)
        yield pd.DataFrame({"piece": found, "uses": uses[found]})

    rows = documents.select("text").mapInPandas(used, "piece int, uses long").groupBy("piece").agg(F.sum("uses"))
    return {r[0]: r[1] for r in rows.collect()}


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens): tokens in the most likely unigram segmentation of each whole text.

    Pre-tokens are the stretches between white space, each with a mark for the
    space before it; tokens do not cross them. A piece is as likely as it is
    frequent in the words of all ``documents``, which are read once for that
    when this function is called. Of equal segmentations, the one with the
    longest last piece counts. Null, empty and blank texts have no tokens.
    Other columns are not read.

    ``model_file`` is a sentencepiece model readable on every executor, by
    default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    uses = piece_uses(documents, path)

    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, known, held = Vocabulary.of_file(path, uses), {}, 0
        for batch in texts:
            rows = []
            for first in range(0, len(batch), 500):
                words = [Counter(t.split()) if t else {} for t in batch.iloc[first : first + 500]]
                if held > HELD:
                    known, held = {}, 0
                new = {w for w in set().union(*words) if w not in known}
                held += sum(map(len, new))
                known |= {w[1:]: n for w, n in vocabulary.counts([SPACE + w for w in new]).items()}
                rows += [(sum(c.values()), sum(n * known[w] for w, n in c.items())) for c in words]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    count = F.pandas_udf(counted, "n_words long, n_tokens long")
    return documents.select("doc_id", count("text").alias("r")).select("doc_id", "r.*")
