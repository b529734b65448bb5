"""SimHash components against all pairs, on small invented texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from fundspark.llm import simhash
from fundspark.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        before = dict(root)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return root


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "ÉTÉ", " ", " x", "UPPER"]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "\x1cnot\x1fspace a b", "a b c", "A  b\x0bc"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 60, 400]))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    return texts + texts[20:25]


def test_components_match_all_pairs(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 3)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(prints, 3).values()))


def test_very_long_text_is_hashed_whole():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("limit", [4, 10**6])
def test_large_buckets_are_dealt_again_without_losing_links(spark, limit):
    """Fingerprints that crowd around a few centres, as near copies of a few templates do."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {0, (1 << 64) - 1}
    for c in centres:
        prints |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 7))) for _ in range(60)}
    rows = sorted(prints)
    dealt = simhash._deal(spark.createDataFrame([(simhash._signed(p),) for p in rows], "print long"), 3, limit)
    buckets = defaultdict(set)
    for r in dealt.collect():
        buckets[r.mask, r.key].add(r.print % (1 << 64))
    together = {(a, b) for ps in buckets.values() for a in ps for b in ps}
    assert all((a, b) in together for a in rows for b in rows if (a ^ b).bit_count() <= 3)
    label = simhash.trie_links(np.array(rows, np.uint64), np.zeros(len(rows), int), 3)
    want = plain_components(dict(enumerate(rows)), 3)
    assert label.tolist() == [want[i] for i in range(len(rows))]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0


def test_rows_that_share_or_lack_an_id(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (7, "quite another text here"), (None, "a b c d"), (None, "lone text")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id is None, r.component_id is None) for r in simhash.near_duplicates(docs).collect())
    assert got == [(False, False)] * 3 + [(True, False), (True, True)]
    assert sorted(r.text for r in simhash.keep_one_per_group(docs).collect()) == ["a b c d", "lone text", "quite another text here"]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (101, 100)], "u long, v long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
