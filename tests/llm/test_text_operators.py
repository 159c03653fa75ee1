"""Page text, language, quality, token counts, packing, decontamination and vector search on made-up rows."""

from __future__ import annotations

import gc
import os
import re
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from adgrain.llm import decontamination, quality, vector_search
from adgrain.llm.decontamination import benchmark_matches, remove_contaminated, words_hit
from adgrain.llm.html_text import main_text, page_blocks, shared_lines
from adgrain.llm.language import fit_languages, identify_languages
from adgrain.llm.packing import Tokens, pack
from adgrain.llm.quality import fit_quality, grade_documents
from adgrain.llm.token_counts import SPACE, Vocabulary, count_tokens, piece_uses
from adgrain.llm.vector_search import nearest_vectors
from adgrain.llm.words import Remembered
from tests.llm.texts import frame, invented, odd_texts


def test_benchmark_matches_brute_force(spark):
    texts = odd_texts()
    items = [(1, texts[0][100:400]), (2, "ONE, two; three"), (3, None), (4, "..."), (5, " ".join(invented(2, 90)[5:30])), (None, "same " * 12)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = word.findall(lower(text)), set(), set()
        for item, phrase in items:
            sought = word.findall(lower(phrase))
            size = min(10, len(sought))
            grams = {tuple(sought[k : k + size]) for k in range(len(sought) - size + 1)} if sought else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in grams:
                    hit |= set(range(k, k + size))
                    names.add(str(item) if item else None)
        expected[i] = (len(words), len(hit), names)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(frame(spark, texts), benchmark).select("*", words_hit().alias("n_hit")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], {m["item_id"] for m in r["matches"]}) for r in found} == expected
    clean = remove_contaminated(frame(spark, texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}
    assert clean.columns == frame(spark, []).columns
    assert benchmark_matches(frame(spark, texts), benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_longest_match_has_its_place(spark):
    passage = invented(9, 30)
    document = " ".join(["start", *passage, "end"])
    benchmark = spark.createDataFrame([(1, " ".join(["x", *passage, "y"]))], "item_id long, text string")
    (row,) = benchmark_matches(frame(spark, [document]), benchmark).collect()
    assert [tuple(m) for m in row["matches"]] == [("1", 1, 30)]


def test_words_of_an_item_in_another_order_are_no_match(spark):
    passage = invented(9, 30)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    (row,) = benchmark_matches(frame(spark, [" ".join(passage[::-1])]), benchmark).collect()
    assert row["n_words"] == 30 and not row["matches"]


def test_rows_are_judged_alone_in_a_large_benchmark(spark, monkeypatch):
    items = [" ".join(invented(k, 20)) for k in range(20, 26)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, ids = [items[0], "clean", items[1], f"{items[2]} x {items[3]}", "clean"], [1, 1, None, None, 2]
    found = []
    for size in (decontamination.BLOCK_CHARS, 100):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        rows = benchmark_matches(frame(spark, texts, ids), benchmark).collect()
        found.append(sorted((str(r["doc_id"]), r["n_words"], sorted(map(tuple, r["matches"]))) for r in rows))
    assert found[0] == found[1] and len(found[0]) == 5


def test_remembered_tokens_are_freed_with_the_task_that_used_them():
    tokens = Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert tokens.of("one two") == tokens.of("one") + tokens.of(" two")
    words = weakref.ref(tokens.words)
    gc.disable()
    try:
        del tokens
        assert words() is None
    finally:
        gc.enable()


def test_packing_is_an_exact_round_trip(spark):
    texts = odd_texts() + ["a  b \n\n c's d", "<|endoftext|> x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack(frame(spark, texts).repartition(3), capacity=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert pack(frame(spark, [])).count() == 0


def test_token_counts_match_a_unigram_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the  nation\nthe", None, "", " ", "\U0001f9ff", "the there therefore nation national internationalisation", "a it's x-ray Über the"]
    documents = frame(spark, [*texts, "the nation " * 3000, "x" * 5000]).repartition(3)
    uses = piece_uses(documents, path)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    told = Counter(k for t in [r["text"] for r in documents.collect()] for w in (t or "").split() for k in pieces.encode(w))
    assert uses == told
    vocabulary = Vocabulary.of_file(path, uses)
    unigram = Tokenizer(models.Unigram([("<unk>", -100.0), *vocabulary.scores.items()], 0, False))
    words = [SPACE + w for t in texts[5:] for w in t.split()]
    assert vocabulary.counts(words) == {w: len(unigram.encode(w).ids) for w in words}
    rows = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(documents).collect()}
    counts = vocabulary.counts([f"{SPACE}the", f"{SPACE}nation"])
    assert rows[0] == (3, 2 * counts[f"{SPACE}the"] + counts[f"{SPACE}nation"]) == (3, 3)
    assert [rows[k] for k in (1, 2, 3)] == [(0, 0)] * 3 and rows[4][1] >= 2
    assert rows[7] == (6000, 6000) and rows[8][0] == 1
    assert len(vocabulary.scores) < pieces.vocab_size()
    assert count_tokens(documents.limit(0)).count() == 0


def test_token_counts_are_near_the_tokenizers_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    root = os.environ["TEST_DATA_DIR"]
    documents = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    own = sum(len(pieces.encode(w)) for r in documents.collect() for w in (r["text"] or "").split())
    assert abs(count_tokens(documents).agg({"n_tokens": "sum"}).first()[0] / own - 1) < 0.03


def test_languages_by_words_and_unseen_words(spark):
    told = [(k, t, lang) for k, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 5)]
    told += [(100, None, "en"), (101, "nothing", None)]
    model = fit_languages(spark.createDataFrame(told, "doc_id long, text string, lang string"))
    texts = ["The garden!", "DER GARTEN", "gardening houses", "gartens hause unde", None, "", "12 !?"]
    found = [r["lang_pred"] for r in identify_languages(frame(spark, texts), model).orderBy("doc_id").collect()]
    assert found == ["en", "de", "en", "de", "und", "und", "und"]
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(frame(spark, ["word"]), nothing).first()["lang_pred"] == "und"


def test_a_rare_language_is_in_a_bounded_sample(spark):
    told = [(k, "the house and the garden", "en") for k in range(400)] + [(400 + k, "das haus und der garten", "de") for k in range(2)]
    model = fit_languages(spark.createDataFrame(told, "doc_id long, text string, lang string"), limit=10)
    assert model.languages == ["de", "en"]
    assert identify_languages(frame(spark, ["der garten"]), model).first()["lang_pred"] == "de"


def test_grades_of_held_out_documents(spark):
    kinds = ["good", "spoilt", "spoilt ruined"]
    texts = [" ".join([*invented(k, 40, 3000), kinds[k % 3]]) for k in range(600)]
    documents = frame(spark, texts)
    ratings = spark.createDataFrame([(k, 2 - k % 3) for k in range(450)] + [(451, None), (None, 1)], "doc_id long, grade int")
    graded = grade_documents(documents, fit_quality(documents, ratings)).where("doc_id >= 450").collect()
    assert np.mean([round(r["expected_grade"]) == 2 - r["doc_id"] % 3 for r in graded]) > 0.95
    assert np.mean([(r["top_grade_chance"] > 0.5) == (r["doc_id"] % 3 == 0) for r in graded]) > 0.95
    unrated = grade_documents(frame(spark, ["x", None, ""]), fit_quality(documents, ratings.limit(0)))
    assert unrated.where("top_grade_chance > 0.99").count() == 3


def test_few_ratings_find_rare_faults(spark):
    """Words that spoil a text stand in a handful of rated documents each; harmless rare words don't count against one."""
    faults = [f"fault{k}" for k in range(12)]
    texts = [" ".join([*invented(k, 60, 3000), *([faults[k // 6 % 12]] if k % 6 == 0 else [])]) for k in range(900)]
    documents = frame(spark, texts)
    ratings = spark.createDataFrame([(k, 1 - (k % 6 == 0)) for k in range(450)], "doc_id long, grade int")
    rated_again = ratings.repartition(5).orderBy("grade")
    first, second = (fit_quality(documents, r) for r in (ratings, rated_again))
    assert np.array_equal(first.weights, second.weights)
    graded = grade_documents(documents, first).where("doc_id >= 450").collect()
    assert np.mean([r["top_grade_chance"] < 0.7 for r in graded if r["doc_id"] % 6 == 0]) > 0.9
    assert np.mean([r["top_grade_chance"] >= 0.7 for r in graded if r["doc_id"] % 6]) > 0.95
    few = fit_quality(documents, ratings, most_features=70 * 60)
    assert 0 < np.count_nonzero(few.weights) < np.count_nonzero(first.weights)
    one = fit_quality(documents, ratings.limit(1))
    assert grade_documents(documents, one).where("top_grade_chance BETWEEN 0 AND 1").count() == 900


def test_page_texts(spark):
    # Made-up pages: two with a marked article, three that share a template, one cut off.
    template = "<div>Welcome to our site</div><p>{}</p><p>All rights reserved</p>"
    article = (
        "<html><head><title>t</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p class='ad'>buy<p>one\n <b>two</b><br>3"
        "<section class='comments'>first!</section></article><aside>side</aside><script>x('</p>')</script></body></html>"
    )
    pages = [
        (1, "http://a.org/x/1", article),
        (2, "http://a.org/x/2", article),
        (3, "http://b.org/y/1", template.format("The first long story of the day")),
        (4, "https://b.org/y/2?q", template.format("Another story that is quite long as well")),
        (5, "http://b.org/z", template.format("A third story, from another folder of the site")),
        (6, None, "<p>no url"),
        (7, "http://c.org", None),
        (8, "http://c.org/a", ""),
    ]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == [
        "A & B\n\none two 3",
        "A & B\n\none two 3",
        "The first long story of the day",
        "Another story that is quite long as well",
        "A third story, from another folder of the site",
        "no url",
        "",
        "",
    ]


def test_lines_that_most_near_pages_share_go(spark):
    # Made-up pages of one site: marked articles with a line on each, one quoted by its neighbour, and a full copy.
    stories = [f"Story number {k} is told here at some length." for k in range(6)]
    html = "<article><p>Read more on our site</p><p>{}</p></article>"
    pages = [(k, f"http://a.org/news/{k}", html.format(story)) for k, story in enumerate(stories)]
    pages[1] = (1, pages[1][1], html.format(f"{stories[0]}</p><p>{stories[1]}"))
    pages.append((6, "http://b.org/1", html.format(stories[0])))
    pages.append((7, "http://b.org/2", html.format(stories[0])))
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    copy = f"Read more on our site\n\n{stories[0]}"
    assert [r["text"] for r in rows] == [stories[0], f"{stories[0]}\n\n{stories[1]}", *stories[2:], copy, copy]


def test_articles_are_not_hidden_by_names_around_them():
    # Made-up pages, each with the one block "story" as its article.
    pages = [
        '<main class="content with-sidebar">story</main>',
        '<div class="page no-sidebar">story</div>',
        '<article class="post comments-open">story</article>',
        '<article class="widget">story</article><div class="share-buttons">x</div>',
        '<div class="sidebar"><div><main><div class="ad">x</div>story</main></div></div>',
        '<form id="all"><div class="widget"><article>story<p class="ad">x</article></div></form>',
        '<main><article>story</article><div id="comments"><article class="comment">x</article></div></main>',
        "<head><title>x</title><body>story",
        "<head><meta charset='utf-8'><title>x</title><p>story",
        "<head><title>x</title>story",
        "<ul><li class='menu-item'>x<li class='menu-item'>x</ul>story",
        "<div><article></div>story</article></div>",
        "<p><span class='ad'>x <span>x</span> x</span>story</p>",
        "<article><header><h1>story</h1><p>by x</header></article>",
        *(
            f"<article>story<div class='{name}'>x</div></article>"
            for name in ("post-comments", "user-comments", "comment-thread", "ad-slot-1", "ad_300x250", "gdpr-notice")
        ),
        "<article class='post'><div class='post-header'>story</div></article>",
    ]
    assert [page_blocks(html)[1] for html in pages] == [["story"]] * len(pages)


def test_shared_lines_are_a_common_subsequence():
    assert shared_lines([1, 2, 3, 4, 5], [1, 9, 3, 2, 4]) in ([0, 1, 3], [0, 2, 3])
    assert shared_lines([1, 1, 2], [1, 2, 2]) == [0, 2]
    assert shared_lines([], [1]) == [] == shared_lines([1], [])


@pytest.mark.parametrize(("size", "block"), [(1, vector_search.BLOCK_VALUES), (1, 200), (3000, 200)])
def test_vector_search_matches_brute_force(spark, monkeypatch, size, block):
    """Also for parts beyond 16 bits, and for cells cut into many blocks."""
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block)
    values = np.random.default_rng(3).normal(size=(300, 8)) * size
    values[50:120] = values[0]
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    rows += [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.selectExpr("*", "'x' AS vector", "7 AS cell", "'y' AS w", "8 AS top")
    found = nearest_vectors(vectors, "vec_id % 20 = 0", 20)
    whole = np.floor(64 * values.astype(np.float32).astype(np.float64)).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:20]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_malformed_vectors_do_not_displace_the_regular_ones(spark):
    sizes = [8] * 13 + [size for size in range(1, 8) for _ in range(12)]
    values = np.random.default_rng(4)
    rows = [(k, values.normal(size=size).tolist()) for k, size in enumerate(sizes)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "true", 20).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in range(13) for b in range(13) if a != b}


def test_one_word_over_and_over_is_one_match(spark):
    items = [(k, "same " * 1000 + f"end{k}") for k in range(3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    (row,) = benchmark_matches(frame(spark, ["other " + "same " * 1_000_000]), benchmark).collect()
    assert row["n_words"] == 1_000_001 and sorted(map(tuple, row["matches"])) == [(str(k), 1, 1_000_000) for k in range(3)]


def test_numerals_are_no_letters(spark):
    model = fit_languages(spark.createDataFrame([(1, "das haus", "de")], "doc_id long, text string, lang string"))
    found = identify_languages(frame(spark, ["½", "12 ² !", "Ⅷ", "½ haus"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "de"]


def test_long_words_are_not_remembered():
    asked = []
    lengths = Remembered(lambda word: asked.append(word) or len(word), limit=2)
    assert [lengths[w] for w in ("a", "a", "b" * 1000, "b" * 1000, "cc", "ddd")] == [1, 1, 1000, 1000, 2, 3]
    assert len(asked) == 5 and dict(lengths) == {"ddd": 3}


def test_the_quality_fit_takes_little_memory_for_each_feature(monkeypatch):
    monkeypatch.setattr(quality, "BUCKETS", 4096)
    grades = np.arange(2000) % 2
    features = [np.arange(2048, dtype="<i4") + 2048 * g for g in grades]
    tracemalloc.start()
    try:
        model = quality.fit_ordinal(features, grades, 1, 3, steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights[0] < 0 < model.weights[-1]
    assert peak < 30 * sum(map(len, features))
