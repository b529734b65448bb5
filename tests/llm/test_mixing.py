"""Mixing against a plain water filling, on small invented sources."""

from __future__ import annotations

import pytest

from fundspark.llm import mixing


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    held: dict[str | None, float] = {}
    while True:
        free = {s: w for s, w in weight.items() if s not in held}
        left = sum(sizes.values()) - sum(held.values())
        target = {s: left * w / sum(free.values()) for s, w in free.items()} | held
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target
        held |= {s: most * sizes[s] for s in over}


def corpus(spark, n=3000):
    sources = ["a", "B", None, "é", "\U0001f600", "￮", "tiny", "empty"]
    rows = []
    for i in range(n):
        s = "a" if i % 3 else sources[i // 3 % 6]
        rows.append((i, " ".join(["w"] * (i % 40)) if i % 50 else None, s, "kept"))
    rows += [(n, "one two", "tiny", None), (n + 1, "", "empty", None), (n + 1, " \t", "empty", None), (None, "no id", "tiny", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")


def test_targets_and_copies(spark):
    docs = corpus(spark)
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    sizes: dict = {}
    for r in sized.collect():
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes)
    targets = mixing.source_targets(sized)
    got = {r.source: r.target for r in targets.collect()}
    assert got == pytest.approx(want)
    taken: dict = {}
    for r in mixing.with_copies(sized, targets).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.15 * want[s] + 60 for s in want)


def test_mix_repeats_whole_rows_and_reruns_agree(spark):
    docs = corpus(spark, 600)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    rows = sorted(map(str, mixed.collect()))
    assert rows == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    assert set(rows) <= set(map(str, docs.collect()))


def test_empty_and_wordless_tables(spark):
    assert mixing.mix(corpus(spark).limit(0)).count() == 0
    assert mixing.mix(corpus(spark).where("source = 'empty'")).count() == 0
