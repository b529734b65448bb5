"""The token file: equal to plain encoding, and exact round trips."""

from __future__ import annotations

import os
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundspark.llm import text, token_file, words
from fundspark.llm.words import WordEncoder


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [None, "", " ", "  two  spaces ", "it's John's\n\nnew line\n  indented", "tab\tand\x0b\x1c\x85control", "a b", "Ġ signs Ġ",
         "été 漢字 \U0001f600 x y 　 z", "end ", "\nstart", "a <|endoftext|> b", "numbers 123 4,567.8!", "w " * 3000 + "w", "x" * 5000]


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, token_file.BLOCK, 2 * token_file.BLOCK + 5])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 50_257, n).astype("<u4")
    if n:
        ids[0] = 2**32 - 1
    assert np.array_equal(token_file.unpack(token_file.pack(ids, bits), n, bits), ids)


def test_words_give_the_ids_of_whole_texts():
    plain = Tokenizer.from_file(vocabulary())
    texts = [t or "" for t in TEXTS]
    with open(vocabulary(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for _ in range(2):
        got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
        assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(words, "WORDS_AT_ONCE", 100)
    with open(vocabulary(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    plain, sizes = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.extend(len(t.split()) for t in texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    numbered = " ".join(f"word{i}" for i in range(1_234))
    assert np.frombuffer(encoder.encode([numbered])[0], "<u4").tolist() == plain.encode(numbered, add_special_tokens=False).ids
    assert max(sizes) == 100


def test_a_worker_frees_the_encoder_for_other_work():
    with open(vocabulary(), encoding="utf-8") as f:
        tokenizer = f.read()
    encoder = WordEncoder.shared(tokenizer)
    assert WordEncoder.shared(tokenizer) is encoder
    gone = weakref.ref(encoder)
    del encoder
    text.held_by_worker("other work", dict)
    assert gone() is None
    text.free_held()


def test_stored_ids_follow_document_order(spark, monkeypatch):
    monkeypatch.setattr(token_file, "CHUNK", 500)
    rows = [(100 - i, t, 5) for i, t in enumerate(TEXTS)] + [(7, "again", 1), (7, "again", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4)
    got = token_file.tokens_of(docs).collect()
    plain, start, want = Tokenizer.from_file(vocabulary()), 0, []
    for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark):
    assert token_file.tokens_of(spark.createDataFrame([], "doc_id long, text string")).count() == 0
