"""Find every window of a fixed length that also starts earlier in a corpus, and cut the covered units out.

A unit is a byte or a word; *earlier* means a smaller doc_id, or an earlier start in the same document.

1. Each window is assigned to its *anchor*, the unit sequence inside it with the smallest hash.  Equal
   windows have equal anchors, so they can only meet in the group of one anchor hash.  A run of windows
   with one anchor is a segment.
2. Groups with a single segment are gone after one shuffle of hashes.  Where all segments of a group are
   copies of one text, the first copy stays and there is nothing to compare.
3. The distinct texts of the other groups meet, once each.  Those that agree with another in enough units
   around the anchor go to the text index that the caller brings (a suffix array, an FM-index): it tells
   which of their windows are equal.  A group with very many texts is dealt out by single windows instead.
4. Repeated windows go back to their documents as ranges of units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.text import small_batches, texts_as_bytes
from fundspark.session import materialize, ship_package, shuffles_freed

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Units hashed at once; positions within fit into the low bits of a hash.
SLICE_BITS = 20
#: Units indexed at once, and distinct texts of an anchor from which it is dealt out by windows.
INDEX_UNITS, GROUP_TEXTS = 1 << 19, 2_000
#: Ranges of places of an anchor in its window, for each of which texts are told apart before they are indexed.
CONTEXTS = 4
RANGES = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32())])

#: Texts, the window's length and where each text's anchor begins -> for each window of each text, in order, a
#: number that equal windows share.  Equal windows have the anchor at the same place.
Index = Callable[[Sequence[bytes], int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Units:
    """How a text is cut: ``words`` or bytes; the window's length and that of an anchor."""

    words: bool
    window: int
    anchor: int

    def cut(self, text: bytes) -> Sequence:
        return text.split() if self.words else text

    def join(self, units: Sequence) -> bytes:
        return b" ".join(units) if self.words else bytes(units)

    def values(self, units: Sequence) -> np.ndarray:
        if self.words:
            return np.fromiter(map(xxhash.xxh64_intdigest, units), np.uint64, len(units))
        return _byte_values()[np.frombuffer(units, np.uint8)]


@cache
def _byte_values() -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(1 << SLICE_BITS, base, np.uint64)])


def segments(values: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Columns ``anchor hash, content hash, start, windows, units before the anchor`` of a text's segments (as unsigned numbers)."""
    step, found = (1 << SLICE_BITS) - window, []
    for at in range(0, max(0, len(values) - window + 1), step):
        part = values[at:at + step + window - 1]
        n = len(part)
        sums = np.r_[np.uint64(0), np.cumsum(part * _powers(int(BASE))[:n])]
        inverse = _powers(int(BASE_INVERSE))

        def hashed(before: np.ndarray, after: np.ndarray, inverse: np.ndarray) -> np.ndarray:
            h = (after - before) * inverse
            h ^= h >> np.uint64(31)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(29)
            return h

        places = np.arange(n - anchor + 1, dtype=np.uint64)
        grams = hashed(sums[:len(places)], sums[anchor:], inverse[:len(places)])
        low = np.uint64((1 << SLICE_BITS) - 1)
        least, span, width, windows = grams & ~low | places, 1, window - anchor + 1, n - window + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:windows], least[width - span:width - span + windows]) & low
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        counts = np.diff(np.r_[starts, windows])
        content = hashed(sums[starts], sums[starts + counts - 1 + window], inverse[starts])
        found.append(np.stack([grams[least[starts].astype(np.int64)], content, (starts + at).astype(np.uint64),
                               counts.astype(np.uint64), least[starts] - starts.astype(np.uint64)]))
    return np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.uint64)


def _version() -> Column:
    """Tells texts with the same doc_id apart."""
    return F.xxhash64("text").bitwiseAND(F.lit(0xFFFF)).cast("int")


def _segment_rows(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [segments(units.values(units.cut(t)), units.window, units.anchor) for t in texts_as_bytes(batch.column(2))]
            rows = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
            anchor, content, start, n, lead = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchor), pa.array(content),
                                              pa.array(start), pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32))],
                                             ["doc_id", "version", "anchor", "content", "start", "n", "lead"])

    return run


def _anchor_rows(units: Units):
    """The anchor hash of every segment, without its other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [segments(units.values(units.cut(t)), units.window, units.anchor)[0] for t in texts_as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    return run


def _cut_texts(units: Units):
    """Documents with the segments to compare -> the segments' texts, or their single windows for large groups."""
    names = ["shard", "anchor", "content", "doc_id", "version", "start", "skip", "lead", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, out = batch.slice(i, 1), []
                text = units.cut(texts_as_bytes(row.column(2))[0])
                doc, version = row.column(0)[0].as_py(), row.column(1)[0].as_py()
                for s in row.column(3)[0].as_py():
                    a, n = s["start"], s["n"]
                    parts = [(k, 1) for k in range(n)] if s["large"] else [(0, n)]
                    for skip, size in parts:
                        cut = units.join(text[a + skip:a + skip + size - 1 + units.window])
                        shard = xxhash.xxh64_intdigest(cut) - (1 << 63) if s["large"] else s["anchor"]
                        out.append((shard, s["anchor"], s["content"], doc, version, a + skip, skip, s["lead"] - skip, cut))
                kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return run


def may_repeat(texts: Sequence[bytes], leads: np.ndarray, units: Units) -> np.ndarray:
    """Which texts may share a window with another one, by what surrounds their anchors.

    A window has ``rest`` units beside its anchor.  If between ``low`` and ``high`` of them come first, then equal
    windows agree on ``low`` units before the anchor and ``rest - high`` after it.  A text that agrees with no other
    in any of these ranges has no repeated window: most texts with a common anchor share little more than that.
    """
    rest = units.window - units.anchor
    step = -(-rest // CONTEXTS)
    ranges = [(low, min(low + step, rest)) for low in range(0, rest, step)]
    seen: dict[int, int] = {}  # the first text with a context
    kept = np.zeros(len(texts), bool)
    for i, (text, lead) in enumerate(zip(texts, leads.tolist(), strict=True)):
        own = units.cut(text)
        for low, high in ranges:
            begin, end = lead - low, lead + units.window - high
            if begin >= 0 and end <= len(own):
                first = seen.setdefault(hash((low, units.join(own[begin:end]))), i)
                if first != i:
                    kept[first] = kept[i] = True
    return kept


def _compared(units: Units, index: Index, limit: int):
    """Texts sorted by shard -> ranges of windows that start earlier in another text (``anchor, content, lo, hi``)."""
    def repeated(t: pa.Table) -> pa.RecordBatch:
        t = t.filter(pa.array(may_repeat(t.column("text").to_pylist(), t.column("lead").to_numpy(), units)))
        if not t.num_rows:
            return pa.RecordBatch.from_pylist([], RANGES)
        texts = t.column("text").to_pylist()
        sizes = np.array([(len(x.split()) if units.words else len(x)) - units.window + 1 for x in texts])
        same = index(texts, units.window, t.column("lead").to_numpy())
        row = np.repeat(np.arange(len(texts)), sizes)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        doc = t.column("doc_id").fill_null(-(1 << 63)).to_numpy()[row]
        start = t.column("start").to_numpy()[row] + inner
        version = t.column("version").to_numpy()[row]
        order = np.lexsort((start, version, doc, same))
        late = np.zeros(len(row), bool)
        here, before = order[1:], order[:-1]
        # A row that is there twice brings its texts twice: they do not repeat each other.
        other = (doc[here] != doc[before]) | (version[here] != version[before]) | (start[here] != start[before])
        late[here] = (same[here] == same[before]) & other
        edge = np.diff(np.r_[0, late.astype(np.int8), 0])
        lo = np.flatnonzero(late & ((inner == 0) | (edge[:-1] == 1)))
        last = np.r_[inner[1:] == 0, True]
        hi = np.flatnonzero(late & (last | (edge[1:] == -1)))
        skip = t.column("skip").to_numpy()[row[lo]]
        pick = pa.array(row[lo])
        return pa.RecordBatch.from_arrays([t.column("anchor").take(pick).combine_chunks(), t.column("content").take(pick).combine_chunks(),
                                           pa.array((inner[lo] + skip).astype(np.int32)), pa.array((inner[hi] + skip + 1).astype(np.int32))],
                                          ["anchor", "content", "lo", "hi"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes // (6 if units.words else 1)
            if size >= limit:
                table = pa.Table.from_batches(held)
                shards = table.column("shard").to_numpy()
                cut = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on
                if cut:
                    yield repeated(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held) // (6 if units.words else 1)
        if held:
            yield repeated(pa.Table.from_batches(held))

    return run


def _shared_segments(keyed: DataFrame, units: Units) -> DataFrame:
    """The segments whose anchor is found more than once, stored."""
    rows = keyed.mapInArrow(_segment_rows(units), "doc_id long, version int, anchor long, content long, start long, n int, lead int")
    # Counts are combined before their shuffle, and the planner can split a common anchor's rows in the join.
    anchors = keyed.select("text").mapInArrow(_anchor_rows(units), "anchor long")
    groups = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    return materialize(rows.join(groups, "anchor"), "shared")


def repeated_ranges(docs: DataFrame, units: Units, index: Index) -> DataFrame:
    """``doc_id, version, ranges``: the units ``[lo, hi)`` of each document that an earlier equal window covers."""
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", _version().alias("version"), "text")
    shared = _shared_segments(keyed, units)
    first = F.min(F.struct("doc_id", "version", "start")).alias("first")
    texts = materialize(shared.groupBy("anchor", "content", "n", "lead").agg(first), "texts")
    different = texts.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > GROUP_TEXTS).alias("large"))
    wanted = texts.join(different, "anchor").groupBy(F.col("first.doc_id").alias("id"), F.col("first.version").alias("v")).agg(
        F.collect_list(F.struct("anchor", "content", F.col("first.start").alias("start"), "n", "lead", "large")).alias("segments"))
    wanted = materialize(wanted, "wanted")
    found = keyed.join(wanted, keyed["doc_id"].eqNullSafe(wanted["id"]) & (keyed["version"] == wanted["v"]))
    cut = found.select("doc_id", "version", "text", "segments").mapInArrow(_cut_texts(units), "shard long, anchor long, content long, doc_id long, version int, start long, skip int, lead int, text binary")
    late = cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _compared(units, index, INDEX_UNITS), "anchor long, content long, lo int, hi int")
    late = late.groupBy("anchor", "content").agg(F.collect_list(F.struct("lo", "hi")).alias("late"))

    known = texts.select("anchor", "content", "first").join(late, ["anchor", "content"], "left")
    every = F.array(F.struct(F.lit(0).alias("lo"), F.col("n").alias("hi")))
    is_first = F.struct("doc_id", "version", "start").eqNullSafe(F.col("first"))
    windows = F.when(~is_first, every).otherwise(F.col("late"))
    ranges = shared.join(known, ["anchor", "content"]).select("doc_id", "version", "start", F.explode(windows).alias("w")).select(
        "doc_id", "version", F.struct((F.col("start") + F.col("w.lo")).alias("lo"), (F.col("start") + F.col("w.hi") - 1 + units.window).alias("hi")).alias("r"))
    return ranges.groupBy("doc_id", "version").agg(F.collect_set("r").alias("ranges"))


def without_repeats(docs: DataFrame, units: Units, index: Index) -> DataFrame:
    """``doc_id, n_units, n_removed, n_spans, kept``: every document with the units that are left of it."""
    with shuffles_freed(docs.sparkSession):  # those of hashes and of texts are each larger than the texts
        ranges = materialize(repeated_ranges(docs, units, index), "ranges")
    ranges = ranges.select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "ranges")
    keyed = docs.select("doc_id", _version().alias("version"), "text")
    joined = keyed.join(ranges, keyed["doc_id"].eqNullSafe(ranges["id"]) & (keyed["version"] == ranges["v"]), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, spans in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                own, at, kept, removed, runs = units.cut(text), 0, [], 0, 0
                end = -1
                for lo, hi in sorted((s["lo"], s["hi"]) for s in spans or ()):
                    if lo > end:
                        runs += 1
                        kept.append(own[at:lo])
                    removed += max(0, hi - max(lo, end))
                    at = end = max(end, hi)
                kept.append(own[at:])
                out.append((len(own), removed, runs, b" ".join(w for k in kept for w in k) if units.words else b"".join(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True))],
                                             ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    return joined.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
