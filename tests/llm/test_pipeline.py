"""The corpus pipeline on a small invented corpus: each stage's decisions reach the end."""

from __future__ import annotations

import random

import corpus_pipeline


SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def test_empty_tables(spark, scratch):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_repeated_rows_and_clashing_names(spark, scratch):
    """Columns named like those that the stages add, or with a dot, pass through; nulls and repeats do no harm."""
    for name in ("labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    rows = [(1, "some text of its own", None, "a"), (1, "some text of its own", None, "a"), (1, "another text with one id", 2.0, "a"),
            (None, "no id at all but words", 3.0, None), (4, None, 4.0, None), (5, "", 5.0, "b")]
    names = ("id", "digest", "fingerprint", "row", "copies", "score", "toxicity")
    schema = "doc_id long, text string, `a.b` double, source string, " + ", ".join(f"{n} int" for n in names)
    docs = spark.createDataFrame([(*r, *range(len(names))) for r in rows], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        kept = {(r.doc_id, r.text, r["a.b"]) for r in out.collect()}
        if name == "near_duplicates":
            assert out.count() == 4 and kept == {r[:3] for r in rows[:4]} | {(4, None, 4.0)}
        elif name != "source_mix":
            assert out.count() == len(rows)


def test_stages_take_effect(spark, scratch):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    rows, labels = [], []
    for i in range(600):
        bad = i % 6 == 0
        rows.append((i, text() + (" nastyword" * 2 + " " + text(5) + " nastyword") * bad, "en", f"s{i % 3}", 1))
        labels.append((i, 1, int(bad)))
    item = text(30)
    rows += [(1000, text(10) + " " + item, "en", "s0", 1), (1001, rows[1][1], "en", "s1", 1), (1002, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not found & {*range(0, 600, 6), 1000, 1001}
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
    assert kept["toxicity"] == {*range(600)} - {*range(0, 600, 6)} | {1000, 1001, 1002}
    assert 1001 not in kept["near_duplicates"] and 1 in kept["near_duplicates"] and 1002 in kept["near_duplicates"]
    assert 1000 not in kept["benchmark_passages"] and 1 in kept["benchmark_passages"]
