"""Contaminated documents against a comparison of every window with every item, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fundspark.llm import decontamination as dec


def shingles(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def plain(docs, items) -> dict[tuple, float]:
    found = {}
    for d, text in docs:
        own = shingles(text)
        for i, passage in items:
            item = Counter(shingles(passage))
            n = item.total()
            for s in range(max(1, len(own) - n + 1)) if n and own else ():
                window = Counter(own[s:s + n])
                score = (window & item).total() / (window | item).total()
                if score >= 0.8:
                    found[d, i] = max(score, found.get((d, i), 0))
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["été", "Größe"]
    text = lambda n: rng.choices(words, k=n)
    items = [(i, " ".join(text(n))) for i, n in enumerate([5, 6, 15, 30, 60, 90, 120, 3])]
    items += [(20, "one two three four five " * 6), (21, None), (22, ""), (23, items[3][1])]
    docs: list[tuple[int | None, str | None]] = [(100, None), (101, ""), (102, "a few words"), (103, items[2][1].upper() + "!")]
    docs.append((104, "one two three four five " * 300))
    for k in range(60):
        part = rng.choice(items[:7])[1].split()
        for _ in range(k % 4):  # edited copies, some of them beyond the threshold
            part[rng.randrange(len(part))] = "edited"
        if k % 5 == 0:
            part.insert(len(part) // 2, "added")
        docs.append((k, ", ".join(text(rng.choice([0, 3, 50])) + part + text(rng.choice([0, 2, 50])))))
    docs.append((None, items[4][1]))
    return docs + docs[5:8], items


def test_matches_every_window(spark, corpus):
    docs, items = corpus
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, key int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in dec.contaminated(table, bench).collect()}
    want = plain(docs, items)
    assert len(want) > 20
    assert got == pytest.approx(want)
    kept = dec.without_benchmark(table, bench)
    assert kept.columns == table.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in table.collect() if r.doc_id not in {d for d, _ in want})


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    bench = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert dec.contaminated(docs.limit(0), bench).count() == 0
    assert dec.without_benchmark(docs, bench.limit(0)).count() == docs.count()
