"""Repeated passages against a plain table of all windows, on small invented documents."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest

from fundspark.llm import byte_repeats, repeats, word_repeats
from fundspark.session import FREE_SHUFFLES, shuffles_freed


def plain(docs: dict[int, str | None], words: bool, window: int) -> dict[int, tuple[int, int, int, str]]:
    seen, result = set(), {}
    for i in sorted(docs):
        text = (docs[i] or "").encode()
        units = text.split() if words else [text[k:k + 1] for k in range(len(text))]
        gone = [False] * len(units)
        for s in range(len(units) - window + 1):
            w = tuple(units[s:s + window])
            if w in seen:
                gone[s:s + window] = [True] * window
            seen.add(w)
        kept = (b" " if words else b"").join(u for u, g in zip(units, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[i] = (len(units), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


@pytest.fixture(scope="module")
def docs() -> dict[int, str | None]:
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("an", "the", "ing", "é") for b in ("or", "est", "ble", "x")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    common, passages = text(40), [text(rng.randrange(15, 120)) for _ in range(8)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " ", 3: "short", 4: "for " * 300, 5: "a" * 700, 6: "for " * 90 + "end"}
    for i in range(10, 130):
        found[i] = text(rng.randrange(5)) + " " + (common if i % 3 else "") + text(rng.randrange(60)) + "\n" + rng.choice(passages) + " " + text(3)
    for i in range(130, 150):
        copy = (found[i - 100] or "").split(" ")
        copy[rng.randrange(len(copy))] = "edit"
        found[i] = " ".join(copy)
    return found | {150: found[20], 151: found[20]}


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("module", [word_repeats, byte_repeats])
def test_matches_all_windows(spark, docs, module, crowded, monkeypatch):
    if crowded:  # every group is dealt out by windows, and indexes are small
        monkeypatch.setattr(repeats, "GROUP_TEXTS", 1)
        monkeypatch.setattr(repeats, "INDEX_UNITS", 3_000)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, start int").repartition(5)
    got = repeats.without_repeats(table, module.UNITS, module.equal_windows).collect()
    want = plain(docs, module.UNITS.words, module.UNITS.window)
    assert sum(w[1] for w in want.values()) > 1000
    assert {r.doc_id: (r.n_units, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want


@pytest.mark.parametrize("make", [word_repeats.suffix_order, byte_repeats.suffix_array])
def test_suffixes_are_in_order(make):
    rng = np.random.default_rng(0)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 16))
        assert list(make(text)) == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_segments_do_not_depend_on_the_slice(monkeypatch):
    values = np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64)
    whole = repeats.segments(values, 20, 8)
    assert whole[3].sum() == 5_000 - 19
    monkeypatch.setattr(repeats, "SLICE_BITS", 10)
    repeats._powers.cache_clear()
    cut = repeats.segments(values, 20, 8)
    repeats._powers.cache_clear()
    assert set(cut[0].tolist()) == set(whole[0].tolist()) and cut[3].sum() == whole[3].sum()


def test_only_texts_with_a_common_window_are_indexed():
    units = repeats.Units(words=False, window=10, anchor=4)
    texts = [b"abcdefANCHghijkl", b"uvwxyzANCHmnopqr", b"123456ANCHghijkl", b"7890+-ANCHst"]
    # The first and third share ANCHghijkl; the others have only the anchor in common.
    assert repeats.may_repeat(texts, np.full(4, 6), units).tolist() == [True, False, True, False]
    for place in range(7):  # one shared window, with the anchor anywhere in it
        shared = b"abcdef"[6 - place:] + b"ANCH" + b"ghijkl"[:6 - place]
        pair = [b"(" * 9 + shared + b")" * 9, b"[" * 9 + shared + b"]" * 9]
        assert repeats.may_repeat(pair, np.full(2, 9 + place), units).all()


def test_shuffles_are_removed_with_their_query(spark, tmp_path):
    def shuffles() -> int:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum(b.toString().startswith("shuffle_") for b in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(manager.getAllBlocks()))

    before = shuffles()
    with shuffles_freed(spark):
        spark.range(1000).repartition(3, "id").write.parquet(str(tmp_path / "numbers"))
    for _ in range(50):  # Spark removes them in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
    assert spark.conf.get(FREE_SHUFFLES, None) is None


@pytest.mark.parametrize("module", [word_repeats, byte_repeats])
def test_odd_rows(spark, module):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (7, text), (7, "other " + text), (None, text), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.without_repeats(table, module.UNITS, module.equal_windows).collect()
    # A null doc_id comes first, and rows with one doc_id and text count as one document.
    assert sorted((r.doc_id is None, r.n_removed > 0) for r in got) == [(False, True)] * 3 + [(True, False)] * 2
    assert repeats.without_repeats(table.limit(0), module.UNITS, module.equal_windows).count() == 0
