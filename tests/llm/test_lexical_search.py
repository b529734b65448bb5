"""Lexical search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundspark.llm import lexical_search as ls


def terms(text):
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def test_numbers_round_trip():
    numbers = np.array([0, 127, 128, 5, 16383, 16384, 2**40, 1, 0])
    packed, width = ls.pack_numbers(numbers)
    assert width.sum() == len(packed) and (ls.unpack_numbers(packed) == numbers).all()


@pytest.mark.parametrize(("block", "postings", "items_at_once"), [(4, 300, 3), (128, 1 << 21, 1000), (2, 1, 1000)])
def test_equals_plain_scoring(spark, monkeypatch, block, postings, items_at_once):
    for name, value in (("BLOCK", block), ("SHARD_POSTINGS", postings), ("ITEMS", items_at_once)):
        monkeypatch.setattr(ls, name, value)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["Ä", "é", "naïve", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(int(rng.lognormvariate(2.5, 1)) + 1)) for i in range(250)]
    docs += [(500 + i, docs[3][1].upper()) for i in range(20)]  # ties
    docs += [(900, None), (901, ""), (902, " .,!"), (903, "w0 " * 5000), (None, "w1 w2 w199"), (-4, docs[3][1])]
    items = [(i, text(12)) for i in range(8)] + [(20, None), (21, "nowhere"), (22, docs[3][1]), (22, docs[3][1]), (None, "w150 w3 w3"), (24, "")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score long, term string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, item int")
    got = sorted((tuple(r) for r in ls.search(ls.build_index(table), asked, 10).collect()), key=str)
    assert got == expected(docs, items, 10)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ask = lambda rows: spark.createDataFrame(rows, "item_id long, text string")
    assert ls.search(ls.build_index(none), ask([(1, "a")]), 5).count() == 0
    assert ls.search(ls.build_index(one), ask([]), 5).count() == 0
