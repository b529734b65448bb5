"""Word languages: marginals against every labelling, and accuracy on invented languages."""

from __future__ import annotations

import itertools
import random

import numpy as np

from fundspark.llm import language


def test_marginals_match_every_labelling():
    rng = np.random.default_rng(1)
    sizes, k = [1, 4, 2, 6], 3
    scores, start, moves = rng.normal(0, 2, (sum(sizes), k)), rng.normal(0, 1, k), rng.normal(0, 1, (k, k))
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    want, pairs, at = [], np.zeros((k, k)), 0
    for n in sizes:
        own, total, both = np.zeros((n, k)), 0.0, np.zeros((k, k))
        for path in itertools.product(range(k), repeat=n):
            p = np.exp(start[path[0]] + sum(scores[at + t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += p
            own[range(n), path] += p
            for a, b in itertools.pairwise(path):
                both[a, b] += p
        want.append(own / total)
        pairs += both / total
        at += n
    assert np.allclose(language.marginals(scores, first, start, moves), np.concatenate(want))
    assert np.allclose(language._pairs(scores, first, start, moves), pairs)


SOUNDS = {"aa": ["ka", "lo", "mi", "sun"], "bb": ["tch", "er", "und", "lo"], "cc": ["eau", "mi", "que", "oi"]}


def invented(rng: random.Random, name: str, n: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[name], k=rng.randrange(1, 4))) for _ in range(n))


def test_learns_languages_and_follows_switches(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, name, rng.randrange(5, 80)), name, 1) for i, name in enumerate(rng.choices(list(SOUNDS), k=500))]
    odd = [(900, None, "aa", 1), (901, " 12 -- 7_", None, 1), (902, "", "aa", 1), (None, invented(rng, "bb", 90_000), None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    model = language.train_on_documents(docs)
    got = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    held = [got[i].lang_pred == name for i, _, name, _ in rows if language.zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(got) == len(rows + odd) and sum(held) >= 0.97 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und"] * 3 + ["bb"]
    words = invented(rng, "aa", 30).split() + invented(rng, "cc", 30).split()
    scores = language._word_scores(model, words, {}, [np.zeros((0, 3), np.float32)])
    labels = language.marginals(scores.astype(float), np.arange(60) == 0, model.start, model.moves).argmax(axis=1)
    assert (labels == np.repeat([0, 2], 30)).mean() > 0.9


def test_tables_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "words here", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.with_language(docs, language.train_on_documents(docs)).collect()] == ["und"]
    assert language.with_language(docs.limit(0), language.train_on_documents(docs)).count() == 0


def test_signs_are_no_letters():
    assert language.words_of("² ½ 12 _") == [] and language.words_of("5 m² Größe") == ["m²", "größe"]


def test_a_language_of_long_texts_only_is_learned(spark):
    rows = [(i, "the cat and the dog " * 4, "en") for i in range(60)] + [(100 + i, "le chat et le chien " * 3000, "fr") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on_documents(docs)
    assert [p[0] for p in language.predict(model, ["le chien et le chat", "the dog and the cat", "²"])] == ["fr", "en", "und"]
