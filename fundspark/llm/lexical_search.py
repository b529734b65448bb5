"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

Index: documents are dealt to shards of a bounded size.  A shard has one row for each of its terms: the
postings (document and frequency) compressed in blocks of ``BLOCK``, and beside each block its *impacts*,
the pairs of frequency and document length that no other pair of the block beats.  They give the block's
highest score under any collection statistics, so an index never depends on N or the average length.

Search, for each item and shard:

1. A term's highest score in the shard bounds its whole list.  Lists are read from the highest bound down
   until those left over cannot lift a new document above the k-th best score: the lists read are the
   essential ones, and every result is in one of them.
2. For the others, a candidate is first held against the maxima of the blocks it would lie in, and only the
   blocks of candidates that still may get there are decompressed.
3. The k best documents are carried from shard to shard within a task, then the tasks' heaps are merged.

Scores are integers, as defined at :func:`search`, so equal scores are exactly equal.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.text import read_documents, small_batches, texts_as_bytes
from fundspark.operators.ranking import ordered_position
from fundspark.session import materialize, ship_package

#: Terms after A-Z became a-z: letters and digits of ASCII, and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 128
#: A shard ends with the document that brings it to this many different (term, document) pairs.
SHARD_POSTINGS = 1 << 21
#: Items searched together.
ITEMS = 1_000
SCALE, LENGTH_SHARE = 1_000_000_000, 50

INDEX = ("shard long, term string, df long, last array<int>, bytes array<int>, postings binary, "
         "impact_block array<int>, impact_tf array<long>, impact_length array<long>")
DOCUMENTS = "doc_ids array<long>, lengths array<long>"


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers as 7-bit groups, the last of each marked by a clear top bit: the bytes, and how many each took."""
    width = np.ones(len(numbers), np.int64)
    for bits in range(7, 63, 7):
        width += numbers >> bits > 0
    ends = np.cumsum(width)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - width, width)
    out = np.repeat(numbers, width) >> 7 * place & 127
    out[place < np.repeat(width, width) - 1] |= 128
    return out.astype(np.uint8), width


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 128) + 1
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(packed)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts) if len(packed) else np.zeros(0, np.int64)


class _Shard:
    """The documents of a shard while it is filled."""

    def __init__(self):
        self.terms: dict[str, int] = {}
        self.doc_ids: list[int] = []
        self.lengths, self.sizes = array("q"), array("q")
        self.term, self.tf = array("i"), array("q")

    def add(self, doc_id: int, counts: Counter) -> None:
        number = self.terms
        self.term.extend([number.setdefault(t, len(number)) for t in counts])
        self.tf.extend(counts.values())
        self.doc_ids.append(doc_id)
        self.lengths.append(counts.total())
        self.sizes.append(len(counts))

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        term, tf = np.frombuffer(self.term, np.int32), np.frombuffer(self.tf, np.int64)
        doc = np.repeat(np.arange(len(self.doc_ids)), np.frombuffer(self.sizes, np.int64))
        order = np.argsort(term, kind="stable")
        term, tf, doc = term[order], tf[order], doc[order]
        length = np.frombuffer(self.lengths, np.int64)[doc]
        first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
        df = np.diff(np.r_[first, len(term)])
        within = np.arange(len(term)) - np.repeat(first, df)
        starts = np.flatnonzero(within % BLOCK == 0)  # of blocks
        block = np.cumsum(within % BLOCK == 0) - 1
        gap = np.where(within % BLOCK == 0, doc, doc - np.r_[0, doc[:-1]])
        packed, width = pack_numbers(np.stack([gap, tf], axis=1).ravel())
        ends = np.cumsum(width.reshape(-1, 2).sum(axis=1))
        last_row = np.r_[starts[1:], len(term)] - 1
        sizes = np.diff(np.r_[0, ends[last_row]])
        # Impacts: by falling frequency, each that is shorter than all before it in its block.
        by = np.lexsort((length, -tf, block))
        b, n = block[by], length[by]
        level = n - b * np.int64(1 << 40)
        shortest = np.minimum.accumulate(level)
        best = np.r_[True, (level[1:] < shortest[:-1])]
        b, n, f = b[best], n[best], tf[by][best]
        blocks_of = np.r_[np.searchsorted(starts, first), len(starts)]  # first block of each term
        impacts_of = np.searchsorted(b, blocks_of)
        local = b - np.repeat(blocks_of[:-1], np.diff(impacts_of))
        bytes_of = np.r_[0, ends[np.r_[first[1:], len(term)] - 1]]
        names = [c.split()[0] for c in INDEX.split(", ")]
        words, raw = list(self.terms), packed.tobytes()

        def lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array((cuts - cuts[0]).astype(np.int32)), pa.array(values[cuts[0]:cuts[-1]], kind))

        for at in range(0, len(words), 20_000):
            to = min(at + 20_000, len(words))
            blocks, impacts, cut = blocks_of[at:to + 1], impacts_of[at:to + 1], bytes_of[at:to + 1]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(to - at, shard)), pa.array(words[at:to], pa.string()), pa.array(df[at:to]),
                lists(doc[last_row].astype(np.int32), blocks, pa.int32()), lists(sizes.astype(np.int32), blocks, pa.int32()),
                pa.array([raw[a:z] for a, z in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                lists(local.astype(np.int32), impacts, pa.int32()), lists(f, impacts, pa.int64()), lists(n, impacts, pa.int64())], names)


def term_counts(text: bytes, find) -> Counter:
    return Counter(find(text.lower().decode(errors="replace")))  # bytes only lower A-Z


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of whole shards; a shard's documents are one more row, with a null term."""
    find, shard, number = re.compile(TERM).findall, _Shard(), TaskContext.get().partitionId() << 32

    def finished() -> Iterator[pa.RecordBatch]:
        for batch in shard.rows(number):
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.nulls(batch.num_rows, pa.list_(pa.int64())) for _ in range(2))], [*batch.schema.names, "doc_ids", "lengths"])
        nothing = [pa.nulls(1, t) for t in batch.schema.types[1:]]
        own = [pa.array([list(x)], pa.list_(pa.int64())) for x in (shard.doc_ids, shard.lengths)]
        yield pa.RecordBatch.from_arrays([pa.array([number]), *nothing, *own], [*batch.schema.names, "doc_ids", "lengths"])

    for batch in small_batches(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1)), strict=True):
            counts = term_counts(text, find)
            if counts:
                shard.add(doc_id, counts)
            if len(shard.term) >= SHARD_POSTINGS:
                yield from finished()
                shard, number = _Shard(), number + 1
    if shard.terms:
        yield from finished()


@dataclass
class Index:
    """``terms`` has the columns of ``INDEX``, ``documents`` the shard and those of ``DOCUMENTS``: one row for each shard."""

    terms: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame) -> Index:
    """Index all terms of all documents ``(doc_id, text)``.  Texts without terms and rows with a null doc_id have no entry."""
    ship_package(docs.sparkSession)
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    rows = materialize(named.mapInArrow(_indexed, f"{INDEX}, {DOCUMENTS}"), "index")
    return Index(rows.where(F.col("term").isNotNull()).drop("doc_ids", "lengths"),
                 rows.where(F.col("term").isNull()).select("shard", "doc_ids", "lengths"))


def _score(weight, tf, m):
    """A term's part of a document's score, for numbers or arrays."""
    return weight * (SCALE * tf // (1000 * tf + 20 * m))


@dataclass
class _List:
    """The postings of a term in a shard, decompressed block by block as needed."""

    row: dict
    weight: int
    m: np.ndarray
    total: int  # documents and terms of the collection
    terms: int
    scores: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self):
        self.last = np.array(self.row["last"])
        self.ends = np.r_[0, np.cumsum(self.row["bytes"])]
        reach = _score(self.weight, np.array(self.row["impact_tf"]), length_part(np.array(self.row["impact_length"]), self.total, self.terms))
        self.maxima = np.zeros(len(self.last), np.int64)
        np.maximum.at(self.maxima, np.array(self.row["impact_block"]), reach)
        self.bound = int(self.maxima.max())
        self.whole = None

    def _unpacked(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores in the blocks from ``first`` to before ``last``."""
        raw = np.frombuffer(self.row["postings"], np.uint8)[self.ends[first]:self.ends[last]]
        gap, tf = unpack_numbers(raw).reshape(-1, 2).T
        # Each block begins anew, so the sum of all gaps before it is taken off.
        total = np.cumsum(gap)
        starts = np.arange(0, len(gap), BLOCK)
        doc = total - np.repeat(np.r_[0, total[starts[1:] - 1]], np.diff(np.r_[starts, len(gap)]))
        return doc, _score(self.weight, tf, self.m[doc])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self._unpacked(0, len(self.last))
        return self.whole

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.scores:
            self.scores[i] = self._unpacked(i, i + 1)
        return self.scores[i]

    def at(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Scores of some documents (ascending) that would lie in ``blocks``."""
        if self.whole is None:
            parts = [self.block(i) for i in np.unique(blocks).tolist()]
            known, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
        else:
            known, scores = self.whole
        at = np.minimum(np.searchsorted(known, docs), len(known) - 1)
        return np.where(known[at] == docs, scores[at], 0)


def length_part(length, total: int, terms: int):
    """What a document's length adds to the denominator: 50 for none, 100 for an average one."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * length * total // terms


def best_of_shard(lists: list[_List], n_docs: int, k: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents that may be among the k best with at least ``threshold``, with their exact scores."""
    lists = sorted((x for x in lists if x.bound > 0), key=lambda x: -x.bound)
    left = sum(x.bound for x in lists)
    scores = np.zeros(n_docs, np.int64)
    threshold = max(threshold, 1)
    essential = 0
    while essential < len(lists) and left >= threshold:
        docs, part = lists[essential].all()
        scores[docs] += part
        left -= lists[essential].bound
        essential += 1
        if n_docs > k:  # k documents have at least this score already
            threshold = max(threshold, int(np.partition(scores, n_docs - k)[n_docs - k]))
    found = np.flatnonzero(scores)
    for x in lists[essential:]:
        found = found[scores[found] + left >= threshold]
        if not len(found):
            break
        left -= x.bound
        block = np.searchsorted(x.last, found)
        inside = block < len(x.last)
        reach = np.where(inside, x.maxima[np.minimum(block, len(x.last) - 1)], 0)
        live = scores[found] + reach + left >= threshold
        found, inside, block = found[live], inside[live], block[live]
        if inside.any():
            scores[found[inside]] += x.at(found[inside], block[inside])
        if len(found) > k:
            threshold = max(threshold, int(np.partition(scores[found], len(found) - k)[len(found) - k]))
    found = found[scores[found] >= threshold]
    return found, scores[found]


def _searched(k: int, total: int, terms: int):
    """Rows of an item block's terms, shard after shard -> the k best documents of each item in this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # item -> scores and doc_ids, best first

        def shard(rows: list[dict]) -> None:
            documents = next(r for r in rows if r["term"] is None)
            ids, m = np.array(documents["doc_ids"]), length_part(np.array(documents["lengths"]), total, terms)
            wanted: dict[int, list[_List]] = {}
            for row in rows:
                if row["term"] is not None:
                    one = _List(row, row["weight"], m, total, terms)
                    for item in row["items"]:
                        wanted.setdefault(item, []).append(one)
            for item, lists in wanted.items():
                scores, names = best.get(item, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                found, new = best_of_shard(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    scores, names = np.r_[scores, new], np.r_[names, ids[found]]
                    order = np.lexsort((names, -scores))[:k]
                    best[item] = scores[order], names[order]

        def results() -> pa.RecordBatch:
            sizes = [len(s) for s, _ in best.values()]
            scores, names = (np.concatenate([v[i] for v in best.values()]) if best else np.zeros(0, np.int64) for i in range(2))
            items = np.repeat(np.array(list(best), np.int64), sizes)
            return pa.RecordBatch.from_arrays([pa.array(items), pa.array(names), pa.array(scores)], ["item", "doc_id", "score"])

        held, current = [], None
        for batch in small_batches(batches, 2_000):
            for row in batch.to_pylist():
                key = row["part"], row["shard"]
                if key != current:
                    if held:
                        shard(held)
                    if current and current[0] != row["part"]:
                        yield results()
                        best.clear()
                    held, current = [], key
                held.append(row)
        if held:
            shard(held)
        yield results()

    return run


def search(index: Index, items: DataFrame, k: int = 50) -> DataFrame:
    """Items ``(item_id, text)`` -> ``item_id, rank, doc_id, score``: the k best documents of each, ties by smaller doc_id.

    With N documents that have terms, L terms in all, df documents with a term, tf occurrences of it in a document
    of n terms, a document scores the sum over the item's different terms of ``w * (10^9 * tf div (1000 * tf + 20 * m))``:
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 50 + 50 * n * N div L``.  Documents with score 0 are
    left out.  Null texts and items without a known term find nothing; each of several equal items has its own rows.
    """
    spark = items.sparkSession
    ship_package(spark)
    lengths = index.documents.select(F.size("doc_ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
    total, terms = lengths.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    texts = materialize(ordered_position(items.where(F.col("text").isNotNull()).select("text").distinct(), ["text"], out="item"), "items")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = texts.select("item", F.explode(F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))).alias("term"))
    asked = asked.groupBy((F.col("item") / ITEMS).cast("long").alias("part"), "term").agg(F.collect_list("item").alias("items"))
    asked = materialize(asked, "asked")
    df = index.terms.select("term", "df").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("all"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("all") + 1)))
    weighted = materialize(asked.join(df, "term").select("part", "term", "items", weight.alias("weight")).where("weight > 0"), "weighted")
    lists = index.terms.join(weighted, "term")
    # Every shard comes with its documents, once for each part of the items.
    parts = index.documents.join(F.broadcast(weighted.groupBy().agg(F.collect_set("part").alias("parts"))))
    documents = parts.select("shard", "doc_ids", "lengths", F.explode("parts").alias("part"))
    rows = lists.unionByName(documents, allowMissingColumns=True).repartition("part", "shard").sortWithinPartitions("part", "shard")
    found = rows.mapInArrow(_searched(k, total, max(terms, 1)), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return items.select("item_id", "text").join(texts, "text").join(ranked, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(build_index(read_documents(spark, tables_dir)), read_documents(spark, tables_dir, "benchmark"), k)
