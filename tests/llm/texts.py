"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, runs string, matches int"


def frame(spark, texts, ids=None):
    """Documents with two further columns, named like columns the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def invented(seed: int, words: int, distinct: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(distinct)}" for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Shared passages, copies, a long text, one repeated word, and texts with nothing in them."""
    shared, other = invented(1, 120), invented(2, 90)
    return [
        " ".join(invented(3, 80) + shared),
        " ".join(shared[:70] + invented(4, 60) + other),
        None,
        "",
        " \n\t ",
        " ".join(other) + "\n" + " ".join(shared[20:]),
        " ".join(other) + "\n" + " ".join(shared[20:]),
        "same " * 130,
        "same " * 60 + "end",
        "É é   b\x0bc",
        "one two three",
        "One TWO three",
        " ".join(invented(5, 6000, 5000)),
        " ".join(invented(5, 6000, 5000)[:-3]),
    ]
