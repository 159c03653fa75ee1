"""Substring, near-duplicate and line deduplication against brute force over small made-up tables."""

from __future__ import annotations

import re

from adgrain.llm.components import connected_components
from adgrain.llm.line_dedup import remove_repeated_lines
from adgrain.llm import near_duplicates
from adgrain.llm.near_duplicates import near_duplicate_groups
from adgrain.llm.substring_dedup import levels, remove_repeated_substrings
from tests.llm.texts import frame, invented, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_substrings_match_brute_force(spark):
    texts = odd_texts()
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = remove_repeated_substrings(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 6000


def test_substring_rows_without_or_with_shared_ids(spark):
    text = " ".join(f"t{k}" for k in range(60))
    rows = remove_repeated_substrings(frame(spark, [text, text, text, text], [None, 4, 4, 9])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (4, 0), (4, 0), (9, 60)]
    assert remove_repeated_substrings(frame(spark, [])).count() == 0


def test_levels_at_most_double():
    assert levels(50) == [13, 25, 50]
    assert levels(7) == [7]


def test_near_duplicates_match_brute_force(spark):
    base = [f"b{k}" for k in range(200)]
    # Each text changes one more word than the one before: a chain whose ends are unlike.
    chain = [" ".join(f"x{k}" if k % 12 == 0 and k < 12 * n else w for k, w in enumerate(base)) for n in range(12)]
    texts = odd_texts() + chain[::-1]
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert len(set(root[14:])) == 1


def test_near_duplicate_rows_without_or_with_shared_ids(spark):
    rows = near_duplicate_groups(frame(spark, ["a b c", "a b c", "a b c", None], [None, 3, 3, 8])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True),
        (3, 3, True),
        (3, 3, True),
        (8, 8, True),
    ]
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (7, 7)], "node long, other long")
    found = dict(connected_components(links).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50}


def test_later_runs_of_lines_go(spark):
    run = [f"line {k}" for k in range(6)]
    texts = [
        "\n".join(["top", *run, "end"]),
        "\n".join(["other", "", *run[:3], "", *run[3:], "new"]),
        "\n".join(["line 2", "alone"]),
        None,
        "",
        "\n".join(["again"] * 5),
    ]
    rows = {r["doc_id"]: r for r in remove_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[k]["n_removed_lines"] for k in range(6)] == [0, 6, 0, 0, 0, 4]
    assert rows[1]["text"] == "other\n\n\nnew"
    assert [rows[k]["text"] for k in (0, 2, 3, 4, 5)] == [texts[0], texts[2], None, "", "again"]
    assert rows[0]["runs"] == "kept" and rows[0]["matches"] == 7
    assert remove_repeated_lines(frame(spark, [])).count() == 0


def test_every_run_of_three_lines_is_found(spark):
    lines = [f"l{k}" for k in range(30)]
    texts = ["\n".join(lines)] + ["\n".join([f"a{k}", *lines[k : k + 3], f"b{k}"]) for k in range(28)]
    removed = remove_repeated_lines(frame(spark, texts)).where("doc_id > 0").select("n_removed_lines").distinct()
    assert [tuple(r) for r in removed.collect()] == [(3,)]


def test_every_repeated_pair_of_lines_is_found(spark):
    lines = [f"l{k}" for k in range(30)]
    texts = ["\n".join(lines)] + ["\n".join([f"a{k}", *lines[k : k + 2], f"b{k}"]) for k in range(29)]
    removed = remove_repeated_lines(frame(spark, texts)).where("doc_id > 0").select("n_removed_lines").distinct()
    assert [tuple(r) for r in removed.collect()] == [(2,)]


def test_a_repeated_line_of_fifty_words_goes_alone(spark):
    passage, shorter = " ".join(invented(6, 50)), " ".join(invented(7, 49))
    texts = [f"{passage}\na\n{shorter}", f"b\n {passage}\nc", passage, shorter, f"d\n{passage}\ne\n{passage}"]
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_lines(frame(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "b\nc", 2: "", 3: shorter, 4: "d\ne"}


def test_texts_that_share_a_doc_id_are_cut_apart(spark):
    run = "\n".join(f"line {k}" for k in range(4))
    texts, ids = [run, f"own\n{run}\nend", "only here\nand here", None], [1, 2, 2, 2]
    rows = [(r["doc_id"], r["text"]) for r in remove_repeated_lines(frame(spark, texts, ids)).collect()]
    assert sorted(rows, key=str) == sorted([(1, run), (2, "own\nend"), (2, texts[2]), (2, None)], key=str)


def test_similar_texts_are_found_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    shared = invented(3, 200)
    texts = [" ".join([*shared, *invented(100 + k, 8)]) for k in range(40)] + [" ".join(invented(500 + k, 60)) for k in range(20)]
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert rows == {k: 0 if k < 40 else k for k in range(60)}
