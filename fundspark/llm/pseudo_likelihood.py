"""Score texts by how well each word can be told from the words on both its sides.

A small network sees two words to the left and two to the right of a masked word and gives every
vocabulary entry a probability; the sum of the logs over all words is the text's masked
pseudo-log-likelihood.

* The vocabulary comes from counts over the whole corpus: the most frequent words have an entry of their
  own, all others share hashed ones.
* An entry is two digits in base 32.  The network predicts the first, then the second given the first, so
  probabilities over all 1,024 entries cost two small products.
* Training covers every document.  In each round every task trains a copy of the network on its own
  documents; Spark averages the copies, weighted by their words, and the next round starts from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.text import read_documents, small_batches, texts_as_bytes
from fundspark.session import ship_package

BASE = 32
OWN_WORDS = 511
EDGE = OWN_WORDS  # stands beyond both ends of a text
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
ROUNDS = 2
BATCH = 4096
WORDS_AT_ONCE = 1 << 12


class Vocabulary(dict):
    """Word (lower-case bytes) -> entry; words without one of their own share the upper half by hash."""

    def __missing__(self, word: bytes) -> int:
        return OWN_WORDS + 1 + zlib.crc32(word) % (BASE * BASE - OWN_WORDS - 1)


def initial(seed: int = 0) -> list[np.ndarray]:
    """First digits and second digits of each neighbour, hidden bias, both outputs with their biases, digit pairs."""
    rng = np.random.default_rng(seed)
    shapes = [(len(SIDES), BASE, HIDDEN), (len(SIDES), BASE, HIDDEN), (HIDDEN,), (HIDDEN, BASE), (BASE,), (HIDDEN, BASE), (BASE, BASE)]
    return [rng.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]


def _softmax(x: np.ndarray) -> np.ndarray:
    np.clip(x, -40, 40, out=x)  # cheaper than subtracting each row's largest, and as safe for so few columns
    np.exp(x, out=x)
    x *= 1 / (x @ np.ones((x.shape[1], 1), x.dtype))
    return x


def _forward(net: Sequence[np.ndarray], near: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden state and the probabilities of both digits of each masked word."""
    high, low, bias, out1, bias1, out2, pairs = net
    entries = (high[:, :, None] + low[:, None]).reshape(len(SIDES), BASE * BASE, -1)
    x = np.take(entries[0], near[0], axis=0)
    for s in range(1, len(SIDES)):
        x += np.take(entries[s], near[s], axis=0)
    x += bias
    hidden = np.tanh(x, out=x)
    return hidden, _softmax(hidden @ out1 + bias1), _softmax(hidden @ out2 + np.take(pairs, first, axis=0))


def _neighbours(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The entries beside the positions ``at``; texts in ``ids`` are parted by two edge entries."""
    return np.stack([ids[at + s] for s in SIDES])


def gradients(net: Sequence[np.ndarray], near: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log-probability of the targets."""
    n, rows, one = len(target), np.arange(len(target)), np.eye(BASE, dtype=np.float32)
    first, second = np.divmod(target, BASE)
    hidden, p1, p2 = _forward(net, near, first)
    d1, d2 = -p1, -p2
    d1[rows, first] += 1
    d2[rows, second] += 1
    back = (d1 @ net[3].T + d2 @ net[5].T) * (1 - hidden * hidden)
    slopes = [np.stack([one[near[s] // BASE].T @ back for s in range(len(SIDES))]),
              np.stack([one[near[s] % BASE].T @ back for s in range(len(SIDES))]),
              back.sum(axis=0), hidden.T @ d1, d1.sum(axis=0), hidden.T @ d2, one[first].T @ d2]
    return [s / n for s in slopes]


def _laid_out(texts: Sequence[bytes], words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries with two edges around each text, the positions of the words, and each text's number of words."""
    ids, sizes = [EDGE, EDGE], []
    for text in texts:
        own = text.lower().split()
        ids += map(words.__getitem__, own)
        ids += (EDGE, EDGE)
        sizes.append(len(own))
    laid, n = np.array(ids, np.int32), np.array(sizes, np.int64)
    is_word = np.ones(len(laid), bool)
    ends = np.cumsum(n + 2) + 2
    is_word[:2] = False
    is_word[np.concatenate([ends - 1, ends - 2])] = False
    return laid, np.flatnonzero(is_word), n


def _grouped(texts: Sequence[bytes], limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in groups of about ``limit`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def train_on(net: list[np.ndarray], groups: Iterator[list[bytes]], words: Vocabulary, rate: float = 0.05) -> tuple[list[np.ndarray], int]:
    """One pass of Adagrad over the texts; the trained copy and the number of words it saw."""
    net, squares, seen = [x.copy() for x in net], [np.full_like(x, 1e-6) for x in net], 0
    rng = np.random.default_rng(0)
    for texts in groups:
        ids, at, _ = _laid_out(texts, words)
        at = rng.permutation(at)
        seen += len(at)
        for i in range(0, len(at), BATCH):
            part = at[i:i + BATCH]
            for x, slope, square in zip(net, gradients(net, _neighbours(ids, part), ids[part]), squares, strict=True):
                square += slope * slope
                x += rate * slope / np.sqrt(square)
    return net, seen


def log_likelihoods(net: Sequence[np.ndarray], texts: Sequence[bytes], words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Summed log-probability and number of words of each text."""
    ids, at, sizes = _laid_out(texts, words)
    logs = np.zeros(len(at) + 1)
    for i in range(0, len(at), WORDS_AT_ONCE):
        part = at[i:i + WORDS_AT_ONCE]
        first, second = np.divmod(ids[part], BASE)
        _, p1, p2 = _forward(net, _neighbours(ids, part), first)
        rows = np.arange(len(part))
        logs[i + 1:i + 1 + len(part)] = np.log(p1[rows, first] * p2[rows, second] + 1e-30)
    total = np.cumsum(logs)
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes], sizes


def corpus_vocabulary(docs: DataFrame, size: int = OWN_WORDS) -> Vocabulary:
    """The most frequent words of all texts (ties in byte order), most frequent first."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")  # as bytes are lower-cased
    words = docs.select(F.explode(F.split(lowered, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()
    return Vocabulary({r.word.encode(): i for i, r in enumerate(top)})


def train_on_corpus(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Train on every document once: each round takes its share of them, and averages what the tasks learned."""
    ship_package(docs.sparkSession)
    net = initial()
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], start: list[np.ndarray] = net) -> Iterator[pa.RecordBatch]:
            trained, seen = train_on(start, (g for b in small_batches(batches) for g in _grouped(texts_as_bytes(b.column(0)))), words)
            flat = np.concatenate([x.ravel() for x in trained]).astype(float)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat * seen), pa.array(np.full(len(flat), seen), pa.int64())],
                                                 ["place", "value", "seen"])

        share = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn).select("text")
        copies = share.mapInArrow(run, "place int, value double, seen long")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).orderBy("place").collect()
        if mean:
            flat, at = np.array([r.value for r in mean], np.float32), 0
            for i, x in enumerate(net):
                net[i], at = flat[at:at + x.size].reshape(x.shape), at + x.size
    return net


def with_pseudo_likelihood(docs: DataFrame, net: list[np.ndarray], words: Vocabulary) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` of every document; null and empty texts have 0 words, 0 and null."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = 0
            for texts in _grouped(texts_as_bytes(batch.column(1))):
                total, n = log_likelihoods(net, texts, words)
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(n), pa.array(total), mean],
                                                 ["doc_id", "n_words", "log_likelihood", "per_word"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, log_likelihood double, per_word double")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_documents(spark, tables_dir)
    words = corpus_vocabulary(docs)
    return with_pseudo_likelihood(docs, train_on_corpus(docs, words), words)
