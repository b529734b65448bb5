"""Remove repeated passages of words, found with a compressed FM-index for each shard of texts.

The index is the Burrows-Wheeler transform of a shard's texts in a wavelet matrix: one bit vector for each
binary digit of a word's number, packed into 64-bit words with a running count.  Backward search adds the
words of a window from last to first and keeps the range of suffixes that begin with them; all windows are
searched at once, and one whose range shrinks to a single suffix is unique and leaves the search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.repeats import Units, without_repeats
from fundspark.llm.text import read_documents

UNITS = Units(words=True, window=20, anchor=8)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of a number sequence in order, by doubling the compared length; the end counts as smallest."""
    rank, span, n = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1, len(text)
    while True:
        after = np.r_[rank[span:], np.zeros(min(span, n), np.int64)][:n]
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
        if n == 0 or rank[order[-1]] == n:
            return order
        span *= 2


class FMIndex:
    """Ranges of suffixes in a text of numbers."""

    def __init__(self, text: np.ndarray):
        n, top = len(text), int(text.max(initial=0)) + 1
        row = text[suffix_order(text) - 1]
        self.size, self.levels = n, []
        begins = np.zeros(top, np.int64)
        for shift in range(max(1, (top - 1).bit_length()) - 1, -1, -1):
            bit = (row >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[bit, np.zeros(-n % 64 + 64, bool)], bitorder="little").view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            level = (shift, packed, counts, n - int(bit.sum()))
            self.levels.append(level)
            begins = self._down(level, np.arange(top), begins)
            row = np.concatenate([row[~bit], row[bit]])
        self.begins = begins
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=top))]

    @staticmethod
    def _down(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of a level continues on the next one, among the rows with the symbol's digit."""
        shift, packed, counts, zeros = level
        block = at >> 6
        ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(symbol >> shift & 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with ``symbol`` followed by what the ranges ``[lo, hi)`` begin with."""
        for level in self.levels:
            lo, hi = self._down(level, symbol, lo), self._down(level, symbol, hi)
        shift = self.smaller[symbol] - self.begins[symbol]
        return lo + shift, hi + shift


def equal_windows(texts: Sequence[bytes], window: int, leads: np.ndarray) -> np.ndarray:
    """A number for each window of ``window`` words of each text; equal windows, and only they, share one."""
    numbers: dict[bytes, int] = {}
    rows = [[numbers.setdefault(w, len(numbers) + 1) for w in t.split()] for t in texts]  # 0 parts the texts
    text = np.array([x for r in rows for x in (*r, 0)], np.int64)
    ends = np.concatenate([np.arange(window - 1, len(r)) + at for r, at in zip(
        rows, np.cumsum([0] + [len(r) + 1 for r in rows[:-1]]), strict=True)]) if rows else np.zeros(0, np.int64)
    index = FMIndex(text)
    same = -1 - np.arange(len(ends))
    left, lo, hi = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), index.size)
    for back in range(window):
        lo, hi = index.extend(text[ends[left] - back], lo, hi)
        more = hi - lo > 1
        left, lo, hi = left[more], lo[more], hi[more]
    same[left] = lo
    return same


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words that a window of 20 covers which also starts earlier."""
    found = without_repeats(read_documents(spark, tables_dir), UNITS, equal_windows)
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
