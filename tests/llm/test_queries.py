"""Columns that the queries derive from the operators' results, against plain Python on small tables made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from adgrain.llm import queries as Q
from tests.llm.texts import frame, invented, odd_texts


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture()
def root(spark, scratch):
    frame(spark, odd_texts()).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_what_is_left_without_repeated_passages(spark, root):
    seen, want = set(), {}
    for k, text in enumerate(odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        want[k] = (len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
        seen |= set(windows)
    assert sum(removed for _, removed, _ in want.values()) > 6000
    assert {r["doc_id"]: tuple(r)[1:] for r in Q.repeated_passages(spark, root).collect()} == want


def test_items_of_contaminated_documents(spark, root):
    shared, other = invented(1, 120), invented(2, 90)
    items = {
        10: " ".join(shared[30:55]).upper(),
        9: f"{' '.join(other[5:20])}!",
        100: "same, same",
        2: "É",
        30: "One two three",
        4: "?!",
        5: None,
        6: " ".join(invented(9, 40)),
    }
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    want = {}
    for k, text in enumerate(odd_texts()):
        words, hit, found = words_of(text), set(), set()
        for item, passage in items.items():
            told = words_of(passage)
            size = min(10, len(told))
            windows = {tuple(told[i : i + size]) for i in range(len(told) - size + 1)} if told else set()
            starts = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + j for i in starts for j in range(size)}
            found |= {str(item)} if starts else set()
        want[k] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert {n for _, _, n, _, _ in want.values()} >= {0, 1, 2}
    assert {r["doc_id"]: tuple(r)[1:] for r in Q.benchmark_contamination(spark, root).collect()} == want


def test_checksums_of_packed_pieces(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(odd_texts())}
    pieces = sorted(Q.packed_sequences(spark, root).collect())
    ends = dict.fromkeys(ids, 0)
    for r in pieces:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == ends[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(b"".join(k.to_bytes(4, "little") for k in part))
        ends[r["doc_id"]] += r["length"]
    assert ends == {k: len(v) for k, v in ids.items()}


def test_held_out_documents_teach_no_language(spark, scratch):
    held_out = {k for k in range(40) if zlib.crc32(str(k).encode()) % 4 == 2}
    # The language told for documents held out is wrong, so a model that had learnt from them would know "xx".
    rows = [(k, ["the house and garden", "das haus und garten"][k % 2], "xx" if k in held_out else ["en", "de"][k % 2]) for k in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = Q.document_languages(spark, scratch).collect()
    assert {r["doc_id"] for r in found if r["held_out"]} == held_out
    assert all(r["lang_pred"] == ["en", "de"][r["doc_id"] % 2] and 0 <= r["score"] <= 1 for r in found)
