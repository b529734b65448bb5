"""Benchmark passages in training documents, found with DataFrame functions only.

A document is contaminated by an item if one of its windows, as long as the item, has a weighted
similarity of 0.8 or more with it: over five-word shingles, the sum of the smaller counts by the sum of
the larger ones.

1. Such a window shares at least 80 % of the item's shingles.  So windows are only looked at where
   enough shingles of an item stand close together; each starts at such a shingle, since moving a window
   on to its first shared shingle never makes it less similar.
2. These windows and all items get 64-bit SimHash fingerprints of their shingles.
3. A multi-index finds every item fingerprint within ``RADIUS`` bits: two such fingerprints differ in at
   most two bits of one of eight bytes, and an item is filed under every value that near for every byte.
4. The exact similarity decides about what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.text import columns_of, free_name, read_documents
from fundspark.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, NEAR = 8, 8, 2
#: Eight bytes that all differ in more than two bits differ in 24 or more.  Windows at the least similarity
#: differ from their item in about 10 of 64 bits, with a standard deviation of 3.
RADIUS = BLOCKS * (NEAR + 1) - 1


def with_shingles(df: DataFrame, out: str) -> DataFrame:
    """Add the hashes of all five-word shingles of ``text`` in order (letters and digits only, lower case)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def hashes(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE)]))

    # The words are bound to a lambda's variable: else the planner may copy their expression to each use of it.
    return df.withColumn(out, F.coalesce(F.get(F.transform(F.array(words), hashes), F.lit(0)), F.array().cast("array<long>")))


def _row_key() -> Column:
    """Tells rows apart by id and text, as ids may be repeated or null."""
    return F.xxhash64("doc_id", "text")


def _fingerprints(shingles: DataFrame, *key: str) -> DataFrame:
    """``(key, shingle)`` rows, repeats included -> the SimHash of each key."""
    ones = [F.sum(F.shiftrightunsigned("shingle", b).bitwiseAND(F.lit(1))).alias(f"b{b}") for b in range(64)]
    sums = shingles.groupBy(*key).agg(F.count("*").alias("n"), *ones)
    bits = [F.when(F.col(f"b{b}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
            for b in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return sums.select(*key, total.alias("print"))


def _byte(print_: Column, block: int) -> Column:
    return F.shiftrightunsigned(print_, block * BLOCK_BITS).bitwiseAND(F.lit(255)).cast("int")


def _bytes(prints: DataFrame) -> DataFrame:
    """One row per byte of each fingerprint."""
    parts = F.array(*[F.struct(F.lit(b).alias("block"), _byte(F.col("print"), b).alias("value")) for b in range(BLOCKS)])
    return prints.withColumn("part", F.explode(parts)).select(*prints.columns, "part.block", "part.value")


def _anchored_windows(hashed: DataFrame, items: DataFrame) -> DataFrame:
    """``(key, shingles)`` and ``(item_id, shingle, n)`` -> ``key, item_id, start, n`` of the windows worth a fingerprint."""
    # An inner explode would first filter by the size of the array, and hash every text twice for that.
    places = hashed.select("key", F.size("shingles").alias("size"), F.posexplode_outer("shingles").alias("place", "shingle"))
    shared = places.join(items.select("item_id", "shingle", "n").distinct(), "shingle")
    spots = shared.groupBy("key", "item_id", "n", "size").agg(F.sort_array(F.collect_set("place")).alias("p"))
    need = F.ceil(F.lit(SIMILARITY) * F.col("n")).cast("int")
    close = F.filter("p", lambda x, k: F.get("p", k + need - 1) - x < F.col("n"))
    starts = F.transform(close, lambda x: F.least(x, F.greatest(F.col("size") - F.col("n"), F.lit(0))))
    return spots.select("key", "item_id", "n", F.explode(F.array_distinct(starts)).alias("start"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, doc_id, item_id, similarity``: each document row with each benchmark item it holds, and the best similarity.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  Null texts and texts of fewer
    than five words hold nothing and are held by nothing.
    """
    hashed = with_shingles(docs.select("doc_id", "text").withColumn("key", _row_key()), "shingles").select("key", "doc_id", "shingles")
    items = with_shingles(benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct(), "shingles")
    items = materialize(items.select("item_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "items")

    # Stored, so that the planner knows its size and joins the documents' shingles to it accordingly.
    windows = materialize(_anchored_windows(hashed, items), "windows")
    found = hashed.join(windows, "key").select(
        "key", "doc_id", "item_id", "start", "n", F.slice("shingles", F.col("start") + 1, F.col("n")).alias("own"))
    found = materialize(found.distinct().select("key", "doc_id", "item_id", "start", "n", F.explode("own").alias("shingle")), "found")

    place = ["key", "item_id", "start"]
    prints = _fingerprints(found, *place)
    flips = [0] + [1 << a for a in range(8)] + [1 << a | 1 << b for a in range(8) for b in range(a)]
    item_prints = _fingerprints(items, "item_id")
    index = _bytes(item_prints).withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).select(
        "item_id", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), F.col("print").alias("item_print"))
    near = _bytes(prints).join(index, ["item_id", "block", "value"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*place).distinct()

    own = found.join(near, place).groupBy(*place, "doc_id", "n", "shingle").agg(F.count("*").alias("times"))
    theirs = items.groupBy("item_id", "shingle").agg(F.count("*").alias("item_times"))
    both = own.join(theirs, ["item_id", "shingle"], "left").groupBy(*place, "doc_id", "n").agg(
        F.sum(F.least(F.col("times"), F.coalesce("item_times", F.lit(0)))).alias("shared"), F.sum("times").alias("all"))
    similarity = F.col("shared") / (F.col("n") + F.col("all") - F.col("shared"))
    best = both.groupBy("key", "doc_id", "item_id").agg(F.max(similarity).alias("similarity"))
    return best.where(F.col("similarity") >= SIMILARITY)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the same columns."""
    own = free_name(docs, "row_key")
    held = materialize(contaminated(docs, benchmark).select(F.col("key").alias(own)).distinct(), "held")
    return docs.withColumn(own, _row_key()).join(held, own, "left_anti").select(*columns_of(docs.columns))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    found = contaminated(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "similarity")
