"""Packed sequences: every id once, no gaps, little padding; ids as of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundspark.llm import packing
from fundspark.llm.words import SeparateWordEncoder

TEXTS = [None, "", " ", "  two  spaces ", "it's John's\n\nnew line", "tab\tand\x0b\x1c\x85control", "ΟΔΟΣ Σ İ", "été ́x",
         "a <|endoftext|> b<|startoftext|>", "numbers 123 4,567.8!", "w " * 9000 + "w", "漢字 \U0001f600"]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_whole_texts():
    with open(vocabulary(), encoding="utf-8") as f:
        encoder = SeparateWordEncoder(f.read(), kept=5)
    texts = [t or "" for t in TEXTS]
    want = [e.ids for e in Tokenizer.from_file(vocabulary()).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == want


def test_words_of_plain_letters_need_only_the_model():
    with open(vocabulary(), encoding="utf-8") as f:
        encoder = SeparateWordEncoder(f.read())
    rng, plain, others = random.Random(3), encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            others.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    letters = ["abcdefghijklmnopqrstuvwxyz", "aeinstßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "абвгдежзийклмнопрстуфхцчшщъыьэюяѐёђѓєѕіїјљњћќѝўџ"]
    text = " ".join("".join(rng.choices(rng.choice(letters), k=rng.randint(1, 12))) for _ in range(3_000))
    text += " " + text.title().replace(" ", ", ")
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert set(others) <= {"", ","}


@pytest.mark.parametrize("capacity", [4096, 100])
def test_cuts(capacity):
    for n in range(1, 3 * capacity):
        lengths = packing.cuts(n, capacity)
        assert sum(lengths) == n and min(lengths) > 0
        # Each piece takes 1/k of a sequence: little more than its own length.
        assert sum(capacity / (capacity // k) for k in lengths) - n <= 1 + capacity / packing.CLOSE**2 + len(lengths)


def padded(length: int, capacity: int) -> int:
    return length if length & (length - 1) == 0 else capacity


@pytest.mark.parametrize(("workers", "left"), [(1, 250_000), (7, 400)])
def test_every_id_lies_in_one_piece(spark, monkeypatch, workers, left):
    monkeypatch.setattr(packing, "LEFT_ROWS", left)
    rng = random.Random(1)
    rows = [(i, "word " * int(rng.lognormvariate(5, 1.5)), 1) for i in range(600)]
    rows += [(1000 + i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(workers)
    pieces = packing.pack(docs, vocabulary()).collect()
    plain = Tokenizer.from_file(vocabulary())
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    got: dict = {i: [] for i in want}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) and p.length == len(p.ids) // 4 and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert got == want
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= packing.CAPACITY
    total = sum(map(len, want.values()))
    assert sum(padded(n, packing.CAPACITY) for n in ends.values()) <= 1.01 * total


def test_same_document_twice(spark):
    docs = spark.createDataFrame([(1, "twice"), (1, "twice")], "doc_id long, text string")
    assert sorted(r.sequence_id is not None and r.start for r in packing.pack(docs, vocabulary()).collect()) == [0, 0]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary()).count() == 0
