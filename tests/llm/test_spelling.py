"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fundspark.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, length=6, count=5, ratio=5):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = Counter(w for t in lowered for w in re.findall("[a-zA-ZÀ-ÿ]+", t) if len(w) >= length)
    n = {w: k for w, k in n.items() if k >= count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "abcdxyzéÿ×É"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(60)]
    out = []
    for rank, w in enumerate(words):
        out += [w] * (400 // (rank + 1) + 4)
        for _ in range(6):  # slips of all three kinds
            i, c = rng.randrange(len(w)), rng.choice(letters)
            out += [rng.choice([w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:]])] * rng.randint(3, 30)
    out += ["aabbccdd"] * 3000 + ["aabbccd"] * 500 + ["aabbcd"] * 90 + ["AABBCC"] * 6 + ["œuvreœuvre"] * 9 + ["x" * 3000] * 5 + ["x" * 2999] * 30
    rng.shuffle(out)
    cut = [" -1,\n"[rng.randrange(5)].join(out[i:i + 50]) for i in range(0, len(out), 50)]
    return [*cut, None, "", " 12 ", cut[0]]


@pytest.mark.parametrize("limit", [spelling.FILTER_BYTES, 64])
def test_equals_all_pairs(spark, monkeypatch, texts, limit):
    """Also with filters so small that they let nearly everything through."""
    monkeypatch.setattr(spelling, "KEPT_WORDS", 50)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (limit,))
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    got = [tuple(r) for r in spelling.spelling_forms(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert ("aabbcd", "aabbccd", "aabbccdd") in {r[:3] for r in want}


def test_tables_without_words(spark):
    for rows in ([], [(None,), ("short words only",)]):
        assert spelling.spelling_forms(spark.createDataFrame(rows, "text string")).count() == 0
