"""Near-duplicate documents by SimHash: a self-join of the binary trie of all fingerprints.

1. Every text gets a 64-bit fingerprint of its word shingles.
2. Two fingerprints at most ``max_bits`` bits apart agree on at least one of
   ``max_bits + 1`` blocks of bits, so each distinct fingerprint is dealt to one bucket
   per block.  A bucket with more than ``bucket_rows`` fingerprints is dealt again, by
   blocks of the bits that its members may still differ in; since fingerprints are
   distinct, this ends, and no task has to hold a large bucket.
3. In a bucket the sorted fingerprints are a binary trie.  Pairs of its nodes are walked
   together from the top; a pair is dropped once its paths differ in more than
   ``max_bits`` bits, or when everything below it is linked already.
4. The links (one per fingerprint and bucket at most, never all pairs of a group) are
   joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.components import connected_components
from fundspark.llm.text import columns_of, free_name, read_documents, with_text_column
from fundspark.session import materialize

SEED = 42
BITS = 64
BUCKET_ROWS = 50_000
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lower-cased.  A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n, ones = len(words) - shingle + 1, np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):  # a very long text in steps
        part = words[start:min(n, start + (1 << 16)) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a long (the 64 bits read as a signed number)."""

    def prints(texts: list[bytes]) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return with_text_column(docs, out, "long", lambda: prints)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking items ``a`` and ``b``: the smallest index of each group."""
    while True:
        la, lb = label[a], label[b]
        if np.array_equal(la, lb):
            return label
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label = up


def trie_links(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """Group fingerprints that are linked within their bucket.

    ``prints`` (unsigned, distinct and ascending in each bucket) and ``bucket`` (runs of equal
    numbers) -> for each item the index of the first item of its group.
    """
    n = len(prints)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    ends = np.r_[starts[1:], n]
    big = ends - starts > 1
    starts, ends = starts[big], ends[big]
    ones: dict[int, np.ndarray] = {}
    uniform = np.arange(1, n + 1)  # end of the run of equal labels that starts at each item
    # (depth, first node, second node, bits that differ so far); a node is a range of items.
    stack = [(0, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while stack:
        depth, a0, a1, b0, b1, err = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            stack.append((depth, *(x[PAIRS_AT_ONCE:] for x in (a0, a1, b0, b1, err))))
            a0, a1, b0, b1, err = (x[:PAIRS_AT_ONCE] for x in (a0, a1, b0, b1, err))
        todo = ~((label[a0] == label[b0]) & (uniform[a0] >= a1) & (uniform[b0] >= b1))
        a0, a1, b0, b1, err = (x[todo] for x in (a0, a1, b0, b1, err))
        if not len(a0):
            continue
        if depth == BITS:
            label = _merge(label, a0, b0)
            change = np.flatnonzero(np.r_[label[1:] != label[:-1], True]) + 1
            uniform = change[np.searchsorted(change, np.arange(n), side="right")]
            continue
        if depth not in ones:
            bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit, dtype=np.int64)]
        c = ones[depth]
        am, bm = a1 - (c[a1] - c[a0]), b1 - (c[b1] - c[b0])  # where the children with a set bit begin
        same = a0 == b0
        children = [(a0, am, b0, bm, err), (am, a1, bm, b1, err), (a0, am, bm, b1, err + 1),
                    tuple(x[~same] for x in (am, a1, b0, bm, err + 1))]
        joined = [np.concatenate(x) for x in zip(*children, strict=True)]
        a0, a1, b0, b1, err = joined
        live = (a1 > a0) & (b1 > b0) & (err <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((depth + 1, *(x[live] for x in joined)))
    return label


def _parts(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` blocks of its free bits."""
    free = [b for b in range(BITS - 1, -1, -1) if not mask >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:], strict=False) if j > i]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _deal(prints: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """``(print)`` -> ``(print, mask, key)``: buckets of fingerprints that agree on the bits of ``mask``.

    Every pair within ``max_bits`` bits shares a bucket, and no bucket has over ``bucket_rows`` rows
    (unless fewer free bits than ``max_bits`` + 1 are left, which bounds it by itself).
    """
    spark, done, level = prints.sparkSession, None, {0}
    rest = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        # At most (max_bits + 1) ** depth masks: a small table of the blocks that each is dealt by.
        finer = {m: _parts(m, max_bits + 1) for m in level}
        options = spark.createDataFrame([(_signed(m), _signed(x)) for m, xs in finer.items() for x in xs], "mask long, finer long")
        dealt = rest.join(F.broadcast(options), "mask").select("print", F.col("finer").alias("mask")).withColumn(
            "key", F.col("print").bitwiseAND(F.col("mask")))
        large = materialize(dealt.groupBy("mask", "key").count().where(F.col("count") > bucket_rows), "buckets")
        level = {r.mask % (1 << BITS) for r in large.select("mask").distinct().collect()}
        final = not level or any(BITS - m.bit_count() <= 2 * (max_bits + 1) for m in level)
        small = dealt if final else dealt.join(large, ["mask", "key"], "left_anti")
        small = small.select("print", "mask", "key")
        done = small if done is None else done.unionAll(small)
        if final:
            return done
        rest = dealt.join(large, ["mask", "key"], "left_semi").select("print", "mask").distinct()


def _linked(max_bits: int, rows_at_once: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(m: np.ndarray, k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
            bucket = np.cumsum(np.r_[False, (m[1:] != m[:-1]) | (k[1:] != k[:-1])])
            order = np.lexsort((p.view(np.uint64), bucket))
            p = p[order]
            first = trie_links(p.view(np.uint64), bucket[order], max_bits)
            own = first != np.arange(len(p))
            return pa.RecordBatch.from_arrays([pa.array(p[own]), pa.array(p[first[own]])], ["u", "v"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held.append(tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)))
            if sum(len(x[0]) for x in held) >= rows_at_once:
                m, k, p = (np.concatenate(x) for x in zip(*held, strict=True))
                # The last bucket may go on in the next batch.
                cut = len(m) - int(np.argmin(np.r_[((m == m[-1]) & (k == k[-1]))[::-1], False]))
                if cut:
                    yield links(m[:cut], k[:cut], p[:cut])
                held = [(m[cut:], k[cut:], p[cut:])]
        if held and sum(len(x[0]) for x in held):
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Documents ``(doc_id, text)`` -> ``doc_id, fingerprint, component_id``, one row per input row.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` bits apart.  Texts that are null or have no word share fingerprint 0 and are linked
    like any other.  Rows with a null doc_id are linked too, but never name a component unless it
    has no other row.
    """
    return _grouped(docs, shingle, max_bits, bucket_rows).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle: int, max_bits: int, bucket_rows: int) -> DataFrame:
    """``doc_id, fingerprint, component_id``, and ``root``, which tells groups apart even if they share a doc_id.

    A further column of ``docs``, ``digest``, is passed on.
    """
    also = [c for c in docs.columns if c == "digest"]
    rows = with_fingerprint(docs.select("doc_id", "text", *also), shingle).drop("text")
    rows = materialize(rows, "prints")
    prints = rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id"))
    dealt = _deal(prints.select("print"), max_bits, bucket_rows)
    pairs = (dealt.repartition("mask", "key").sortWithinPartitions("mask", "key").select("mask", "key", "print")
             .mapInArrow(_linked(max_bits, bucket_rows), "u long, v long"))
    roots = connected_components(pairs)
    grouped = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    grouped = materialize(grouped, "groups")
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(named, "root").select(F.col("print").alias("fingerprint"), "component_id", "root")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "root", *also)


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays, whole."""
    # The text's digest joins the key, as different texts may carry one doc_id.
    own = [free_name(docs, name) for name in ("id", "no_id", "digest")]
    key = [F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), F.xxhash64("text")]
    groups = _grouped(docs.select("doc_id", "text", key[2].alias("digest")), shingle, max_bits, BUCKET_ROWS)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "digest")).alias("k"))
    kept = kept.select(F.coalesce("k.doc_id", F.lit(0)), "k.no_id", "k.digest").toDF(*own)
    # One shuffle of the texts serves both steps.
    found = docs.withColumns(dict(zip(own, key, strict=True))).join(kept, own, "left_semi")
    return found.dropDuplicates(own).select(*columns_of(docs.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
