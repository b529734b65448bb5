"""Remove repeated byte strings, found with a suffix array that is built in linear time by grouping.

Suffixes are grouped by their longest prefix that is a Lyndon word, and the groups are processed in
descending order.  When a group is reached, its prefixes are final.  Each of its suffixes is appended to the
nearest smaller suffix on its left, whose own prefix grows by it; suffixes that grow alike move to a new
group behind the one they leave.  A second pass emits the suffixes: within a group, order is that of what
follows the shared prefix, which is a smaller suffix and so placed already.  Nothing is renamed or sorted
recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.repeats import Units, without_repeats
from fundspark.llm.text import read_documents

UNITS = Units(words=False, window=100, anchor=24)


def suffix_array(text: np.ndarray) -> list[int]:
    """Start of every suffix in ascending order; the end of the text counts as smallest."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if n else np.zeros(0, int)
    owner = np.empty(n, np.int64)
    owner[order] = np.repeat(begins, np.diff(np.r_[begins, n]))
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    # A group is a range of ``rows``: ``group`` gives its first place, ``ends`` the end of the range that starts there.
    rows, place, group = order.tolist(), slot.tolist(), owner.tolist()
    ends = dict(zip(begins.tolist(), [*begins[1:].tolist(), n], strict=True)) if n else {}
    left = list(range(-1, n - 1))  # nearest suffix on the left that may still be smaller
    after = list(range(1, n + 1))  # where the prefix of a suffix ends
    done = bytearray(n)
    at = n
    while at:
        begin = group[rows[at - 1]]
        members = rows[begin:at]
        for i in members:
            done[i] = 1
        times: dict[int, int] = {}
        for i in sorted(members) if len(members) > 1 else members:
            j = left[i]
            while j >= 0 and done[j]:
                j = left[j]
            k = i
            while left[k] != j:  # shorten the path for later searches
                left[k], k = j, left[k]
            if j >= 0:
                times[j] = times.get(j, 0) + 1
                after[j] = after[i]
        if len(times) == 1:
            levels = [list(times)]
        else:
            by: dict[int, list[int]] = {}
            for j, c in times.items():
                by.setdefault(c, []).append(j)
            levels = [by[c] for c in sorted(by, reverse=True)]
        for level in levels:  # those that grew most are largest and go to the very end
            moved: dict[int, int] = {}
            for j in level:
                g = group[j]
                end = ends[g] - 1
                ends[g] = end
                p, other = place[j], rows[end]
                rows[end], rows[p] = j, other
                place[j], place[other] = end, p
                moved[g] = moved.get(g, 0) + 1
            for g, count in moved.items():
                new = ends[g]
                ends[new] = new + count
                for j in rows[new:new + count]:
                    group[j] = new
        at = begin

    follows: list[list[int] | None] = [None] * (n + 1)
    for i in range(n):
        if follows[after[i]] is None:
            follows[after[i]] = [i]
        else:
            follows[after[i]].append(i)
    result, free = [0] * n, dict.fromkeys(group, 0)
    read, current = -1, n
    while True:
        for i in follows[current] or ():
            g = group[i]
            result[g + free[g]] = i
            free[g] += 1
        read += 1
        if read == n:
            return result
        current = result[read]


def equal_windows(texts: Sequence[bytes], window: int, leads: np.ndarray) -> np.ndarray:
    """A number for each window of ``window`` bytes of each text; equal windows, and only they, share one.

    The suffixes are those of a text of 16-byte blocks, numbered in the order of their bytes.  Every text is
    shifted so that its anchor begins a block: then equal windows are cut into equal blocks.
    """
    shifts = -np.asarray(leads, np.int64) % 16
    sizes = np.array([len(t) for t in texts], np.int64)
    padded = (shifts + sizes + 15) // 16 * 16 + 16  # a block of zeros parts the texts
    raw = b"".join(bytes(s) + t + bytes(p - s - len(t)) for s, p, t in zip(shifts.tolist(), padded.tolist(), texts, strict=True))
    halves = np.frombuffer(raw, ">u8").astype(np.uint64)
    left, right = halves[::2], halves[1::2]
    order = np.lexsort((right, left))
    number = np.empty(len(left), np.int64)
    number[order] = np.cumsum(np.r_[True, (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)])
    place = np.empty(len(left), np.int64)
    place[suffix_array(number)] = np.arange(len(left))

    counts = np.maximum(sizes - window + 1, 0)
    begins = np.cumsum(padded) - padded + shifts
    starts = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    same, used = np.empty(len(starts), np.int64), 0
    for head in range(16):  # windows with so many bytes before their first whole block
        own = np.flatnonzero(-starts % 16 == head)
        if not len(own):
            continue
        first = (starts[own] + head) // 16
        order = np.argsort(place[first])
        own, first = own[order], first[order] * 2
        # Neighbours in the array that agree on the rest of the window are one class; the bytes before it tell classes apart.
        full, rest = divmod(window - head, 8)
        alike = np.arange(1, len(first))
        for k in range(full):
            alike = alike[halves[first[alike] + k] == halves[first[alike - 1] + k]]
        if rest:
            cut = np.uint64(64 - 8 * rest)
            alike = alike[halves[first[alike] + full] >> cut == halves[first[alike - 1] + full] >> cut]
        new = np.ones(len(first), np.int64)
        new[alike] = 0
        group = np.cumsum(new)
        if head:
            near = halves[first - 1] & np.uint64((1 << 8 * min(head, 8)) - 1)
            far = halves[first - 2] & np.uint64((1 << 8 * (head - 8)) - 1) if head > 8 else np.zeros_like(near)
            order = np.lexsort((near, far, group))
            change = (np.diff(group[order]) != 0) | (np.diff(near[order]) != 0) | (np.diff(far[order]) != 0)
            group = np.empty_like(group)
            group[order] = np.cumsum(np.r_[True, change])
        same[own] = group + used
        used += len(own)
    return same


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes that a string of 100 covers which also starts earlier."""
    found = without_repeats(read_documents(spark, tables_dir), UNITS, equal_windows)
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
