"""The masked model: gradients, probabilities that sum to one, and held-out texts told from shuffled ones."""

from __future__ import annotations

import random

import numpy as np

from fundspark.llm import pseudo_likelihood as pl


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = [x.astype(float) for x in pl.initial(1)]
    near, target = rng.integers(0, 1024, (4, 9)), rng.integers(0, 1024, 9)

    def value() -> float:
        first, second = np.divmod(target, pl.BASE)
        _, p1, p2 = pl._forward(net, near, first)
        return float(np.log(p1[range(9), first] * p2[range(9), second]).mean())

    for x, slope in zip(net, pl.gradients(net, near, target), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), x.shape)
        x[place] += 1e-5
        above = value()
        x[place] -= 2e-5
        assert abs((above - value()) / 2e-5 - slope[place]) < 1e-5
        x[place] += 1e-5


def test_probabilities_of_all_entries_sum_to_one():
    near = np.arange(4)[:, None].repeat(1024, axis=1)
    first, second = np.divmod(np.arange(1024), pl.BASE)
    _, p1, p2 = pl._forward(pl.initial(2), near, first)
    assert abs((p1[range(1024), first] * p2[range(1024), second]).sum() - 1) < 1e-4


def test_ordered_text_scores_above_shuffled_text(spark):
    rng = random.Random(6)
    cycle = [f"word{i}" for i in range(40)]
    ordered = lambda n: (cycle * (n // 40 + 2))[(s := rng.randrange(40)):s + n]
    texts = [" ".join(ordered(rng.randrange(20, 200))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, per_word double").repartition(2)
    words = pl.corpus_vocabulary(docs)
    net = pl.train_on_corpus(docs, words)
    new = ordered(100)
    rows = [(0, " ".join(new)), (1, " ".join(rng.sample(new, 100))), (2, None), (3, ""), (4, "unseen"), (None, "word1 " * 300_000), (0, " ".join(new))]
    got = pl.with_pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), net, words).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and by[0].per_word > by[1].per_word + 1
    assert [by[i].n_words for i in (0, 2, 3, 4, None)] == [100, 0, 0, 1, 300_000]
    assert by[2].per_word is None and by[3].log_likelihood == 0 and by[4].log_likelihood < 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    words = pl.corpus_vocabulary(docs)
    assert pl.with_pseudo_likelihood(docs, pl.train_on_corpus(docs, words), words).count() == 0


def test_capitals_beyond_ascii_find_their_entry(spark):
    docs = spark.createDataFrame([("École École ÉCOLE",)], "text string")
    words = pl.corpus_vocabulary(docs)
    assert {w for w in words} == {"École".encode().lower(), "ÉCOLE".encode().lower()}
