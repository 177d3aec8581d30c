"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from absentia.llm.common import store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string, _slot long"


def made_up_documents() -> list[tuple]:
    rng = random.Random(9)
    letters = {"en": "aeiounrst", "xx": "äöükžvjlm"}
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "xx"
        text = " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(3, 8))) for _ in range(60))
        rows.append([i, text, lang if i % 5 else None, "web"])
    rows[50][1] = rows[7][1].upper() + " end"  # a near copy
    rows[60][1] += " this passage of the benchmark has more than ten words in a row to be found"
    rows[70][1] += " write to jo@example.org now"
    rows[80][1], rows[81][1] = None, "12 34 !"
    return [(*r, len(r[1] or ""), 0.123, "kept", r[0]) for r in rows]


def test_stages_act_and_pass_other_columns_on(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    passage = "This passage of the benchmark has more than ten words in a row to be found"
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = [set(range(120)) - {80, 81}]
    kept += [kept[0] - {50}, kept[0] - {50, 60}, kept[0] - {50, 60}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES[:-1], kept):
        docs = store(stage(spark, docs, str(tmp_path)), "stage")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {r["doc_id"] for r in found} == ids and len(found) == len(ids), name
        assert {(r["score"], r["spans"]) for r in found} == {(0.123, "kept")}, name
        assert all(r["_slot"] == r["doc_id"] for r in found), name
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[70].endswith("write to [EMAIL] now") and texts[7] == rows[7][1]
    assert {r["lang"] for r in found} == {"en", "xx"}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[-1]


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
