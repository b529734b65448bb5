"""Group the rare spellings of a corpus with the frequent word that they miss by one letter.

1. The words of all texts are counted; those long and frequent enough are the vocabulary.
2. The vocabulary goes into Bloom filters, one for each word length, cut into 64-bit blocks.  Their
   total size is bounded by ``FILTER_BYTES``, so they are broadcast.
3. For every word, the edits of one letter are generated as hashes and looked up in the filter of
   their length.  Of two words one letter apart, one is the other with a letter deleted or with a
   letter replaced by a later one, so each pair is met once and insertions need no search.
4. Only edits that a filter lets through are spelled out and shuffled to a join with the vocabulary,
   which removes the filters' false alarms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.text import small_batches, texts_as_bytes
from fundspark.session import materialize, ship_package

#: Latin letters with and without accents, after A-Z became a-z.
LETTERS = "a-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LEAST_LENGTH, LEAST_COUNT, RATIO = 6, 5, 5
#: Bits for each word of the vocabulary, as long as all filters together stay below the bound.
WORD_BITS, FILTER_BYTES = 24, 32 << 20
#: Words from this length on share a filter.
LONGEST = 48
#: Different words that a task counts before it passes their counts on.
KEPT_WORDS = 300_000

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs in all texts (null: none), if often and long enough."""
    ship_package(docs.sparkSession)
    pattern = f"[{LETTERS}]{{{least_length},}}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(pattern).findall, Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in small_batches(batches):
            for text in texts_as_bytes(batch.column(0)):
                held.update(find(text.lower().decode(errors="replace")))  # bytes only lower A-Z
            if len(held) > KEPT_WORDS:
                yield counts()
                held.clear()
        yield counts()

    parts = docs.select("text").mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """The words of one length at a time: their places and their letters as a matrix."""
    places: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        places.setdefault(len(w), []).append(i)
    for length, own in places.items():
        letters = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), "<u4")
        yield own, letters.reshape(-1, length).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[1, np.full(n - 1, BASE, np.uint64)].astype(np.uint64), dtype=np.uint64)


def _block_and_mask(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block (of a power of two) that a hash belongs to, and the four bits it sets there."""
    h = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    one, low = np.uint64(1), np.uint64(63)
    mask = (one << (h & low)) | (one << (h >> np.uint64(6) & low)) | (one << (h >> np.uint64(12) & low)) | (one << (h >> np.uint64(18) & low))
    return h >> np.uint64(24) & np.uint64(blocks - 1), mask


def _filter_blocks(counts: dict[int, int], limit: int) -> dict[int, int]:
    """Blocks of each length's filter: a power of two, fewer for all if they would exceed the limit."""
    bits = float(WORD_BITS)
    while True:
        blocks = {k: 1 << max(0, int(np.ceil(np.log2(max(1.0, n * bits / 64))))) for k, n in counts.items()}
        if 8 * sum(blocks.values()) <= max(limit, 8 * len(blocks)):
            return blocks
        bits /= 2


def length_filters(words: DataFrame, limit: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """One blocked Bloom filter for each length (those from ``LONGEST`` on share one), in all ``limit`` bytes at most."""
    shard = F.least(F.length("word"), F.lit(LONGEST))
    sizes = _filter_blocks({r[0]: r[1] for r in words.groupBy(shard).count().collect()}, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                own = min(letters.shape[1], LONGEST)
                block, mask = _block_and_mask((letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64), sizes[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), own, np.int32)), pa.array(block.astype(np.int32)), pa.array(mask.view(np.int64))],
                    ["length", "block", "mask"])

    marks = words.select("word").mapInArrow(run, "length int, block int, mask long")
    found = marks.groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow()  # one row a block: bounded
    length, block, mask = (found.column(i).to_numpy() for i in range(3))
    filters = {k: np.zeros(n, np.uint64) for k, n in sizes.items()}
    for k, bits in filters.items():
        bits[block[length == k]] = mask[length == k].view(np.uint64)
    return filters


def _edits(letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """Edits that pass their filter: the letter's place, the words' numbers, and the new letters (none: deleted)."""
    length = letters.shape[1]
    powers = _powers(length)
    terms = letters * powers
    before = np.cumsum(np.c_[np.zeros(len(letters), np.uint64), terms], axis=1, dtype=np.uint64)

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        bits = filters.get(min(size, LONGEST))
        if bits is None:
            return np.zeros(len(hashes), bool)
        block, mask = _block_and_mask(hashes, len(bits))
        return bits[block] & mask == mask

    for i in range(length):
        # Deleting either of two equal neighbours gives one word: the first of them stands for both.
        rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
        shorter = before[rows, i] + (before[rows, length] - before[rows, i + 1]) * BASE_INVERSE
        yield i, rows[known(shorter, length - 1)], None
        later = ALPHABET > letters[:, i, None]
        rows, new = np.nonzero(later)
        replaced = before[rows, length] + (ALPHABET[new] - letters[rows, i]) * powers[i]
        hit = known(replaced, length)
        yield i, rows[hit], ALPHABET[new[hit]]


def near_words(words: DataFrame, limit: int = FILTER_BYTES) -> DataFrame:
    """``(word, n)`` -> ``a, a_n, b, b_n``: every pair of words exactly one letter apart, once."""
    spark = words.sparkSession
    ship_package(spark)
    filters = spark.sparkContext.broadcast(length_filters(words, limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2_000):
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for own, letters in _by_length(words):
                places, edited = [], []
                for i, rows, new in _edits(letters, filters.value):
                    chosen = [own[r] for r in rows]
                    places += chosen
                    with_ = [""] * len(chosen) if new is None else map(chr, new.tolist())
                    edited += [words[p][:i] + c + words[p][i + 1:] for p, c in zip(chosen, with_, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[p] for p in places], pa.string()), pa.array(counts[places] if places else [], pa.int64()), pa.array(edited, pa.string())],
                    ["a", "a_n", "b"])

    probes = words.select("word", "n").mapInArrow(run, "a string, a_n long, b string")
    return probes.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, form)`` -> ``word, root``: where the forms lead.  Each step doubles the way covered."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if step.where(F.col("next").isNotNull()).isEmpty():
            return step.select("word", "root")
        roots = step.drop("next")


def spelling_forms(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """Documents with a ``text`` -> ``word, form, root, n, n_near, form_n``, one row for each word of the vocabulary.

    ``form`` is the most frequent word one letter apart (ties: the first in code-point order), if it is at least
    ``ratio`` times as frequent as the word, else null; ``root`` is where the forms lead from the word, itself if
    it has none.  Other columns play no part; null and empty texts have no words; repeated rows count each time;
    an empty table gives no rows.
    """
    words = materialize(word_counts(docs, least_length, least_count), "words")
    pairs = near_words(words)
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", -F.col("best.col1"), "best.near").toDF("word", "n_near", "near_n", "near")
    taken = F.col("near_n") >= ratio * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(taken, F.col("near_n")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
