"""The corpus pipeline, stage by stage, on a few documents made up for the test."""

from __future__ import annotations

import corpus_pipeline as P
from adgrain.llm import near_duplicates
from tests.llm.texts import invented

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lines(seed: int, count: int = 20) -> list[str]:
    return [" ".join(invented(100 * seed + k, 12, 3000)) for k in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "made up", len(t or "")) for k, t in enumerate(texts)], SCHEMA)


def test_copies_leave_no_scraps_and_no_blank_documents(spark):
    one, two = lines(1), lines(2)
    texts = [
        "\n".join(one),
        "\n".join([*one[:7], "one line is another", *one[8:]]),
        "\n\n".join(one),
        "\n".join([*two, *one[:5]]),
        None,
        "",
        "short",
        "short",
    ]
    left = P.drop_repeated_lines(spark, documents(spark, texts), "")
    assert left.schema.names == documents(spark, []).schema.names
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 3: "\n".join(two), 4: None, 5: "", 6: "short", 7: "short"}
    kept = P.drop_near_duplicates(spark, left, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 5, 6]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    docs = documents(spark, ["\n".join(lines(1)), "\n".join(lines(1)), "\n".join(lines(2))])
    assert plan(P.drop_repeated_lines(spark, docs, "")).count("ArrowEvalPython [_cut") == 1
    plans, join = [], near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: plans.append(plan(links)) or join(links))
    assert P.drop_near_duplicates(spark, docs, "").count() == 2
    assert len(plans) == 2 and not any("InPandas" in p for p in plans)


def test_all_stages_on_odd_and_on_no_documents(spark, scratch):
    good = ["\n".join(lines(k)) for k in range(3, 9)]
    passage = " ".join(invented(1, 40))
    texts = [*good, good[0], None, "", f"{lines(11)[0]} {passage}", "\n".join(lines(12))]
    for name, rows in (("full", documents(spark, texts)), ("none", documents(spark, []))):
        root = f"{scratch}/{name}"
        rows.write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        packed = P.run(spark, root).select("doc_id").distinct().collect()
        # Without ratings every document is kept by the first stage.
        assert sorted(r[0] for r in packed) == ([0, 1, 2, 3, 4, 5, 7, 8, 10] if name == "full" else [])
