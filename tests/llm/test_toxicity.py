"""Toxicity: held-out accuracy on invented text in which a few made-up words mark toxic documents."""

from __future__ import annotations

import random

from fundspark.llm import toxicity

MARKS = ["vexword", "grimterm", "foulname"]


def invented(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    parts = ["an", "the", "ing", "or", "est", "ble", "tion", "re", "ha"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(30, 200))]
        bad = i % 5 == 0
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(MARKS))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_learns_and_tells_unseen_documents_apart(spark):
    rows = invented(1500, 1)
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows] + [(-1, None, 9.0), (-2, "", 9.0), (-2, "", 9.0), (None, "x " * 200_000, 9.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows] + [(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    held = [(got[i] >= 0.5, k) for i, _, k in rows if toxicity.zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(p == k for p, k in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for s in got.values()) and max(got[-1], got[-2], got[None]) < 0.5
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id in (-1, -2) or doc_id is null").count() == 4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.5 for r in toxicity.with_toxicity(docs, toxicity.fit_on_labels(docs, labels)).collect()] == [True]
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
