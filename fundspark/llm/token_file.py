"""Token ids of a corpus in a compact binary table, in document order.

Layout under one folder, written by Spark (so a lost executor's part is simply redone):

* ``chunks``: runs of whole documents.  ``shard`` and ``chunk`` number them in document order;
  ``start`` is the chunk's first id within its shard; ``doc_ids`` and ``lengths`` list its documents.
  Their ids are cut into blocks of ``BLOCK``.  A block is transposed into planes (the first byte of
  every id, then the second, ...; or bit by bit) and each plane is compressed with zstandard: the
  high planes are almost constant and take next to no room.
* ``index``: one row per chunk with its first id in the whole corpus, its size and its range of doc_ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.text import read_documents, small_batches
from fundspark.llm.words import WordEncoder
from fundspark.session import ship_package, work_path

BLOCK = 1 << 16
CHUNK = 1 << 18
END_ID = 0
CHUNKS = ("shard int, chunk int, start long, n_ids long, bits boolean, doc_ids array<long>, lengths array<long>, "
          "planes array<binary>")


def pack(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of each block of ids (unsigned, 32 bits), one block after another."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for at in range(0, len(ids), BLOCK):
        rows = np.ascontiguousarray(ids[at:at + BLOCK], "<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            rows = np.unpackbits(rows, axis=1, bitorder="little")
            planes += [squeeze(np.packbits(p).tobytes()) for p in rows.T]
        else:
            planes += [squeeze(np.ascontiguousarray(p).tobytes()) for p in rows.T]
    return planes


def unpack(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """The ``n`` ids that :func:`pack` wrote."""
    expand, width = zstandard.ZstdDecompressor().decompress, 32 if bits else 4
    ids = np.empty(n, "<u4")
    for k, at in enumerate(range(0, n, BLOCK)):
        own = [np.frombuffer(expand(p), np.uint8) for p in planes[k * width:(k + 1) * width]]
        size = min(BLOCK, n - at)
        rows = np.stack([np.unpackbits(p, count=size) for p in own] if bits else own, axis=1)
        rows = np.packbits(rows, axis=1, bitorder="little") if bits else rows
        ids[at:at + size] = np.ascontiguousarray(rows).view("<u4").ravel()
    return ids


def _chunks(tokenizer, bits: bool):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer.value)
        shard, chunk, start, ids, held, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            planes = pack(np.frombuffer(b"".join(held), "<u4"), bits)
            values = (shard, chunk, start, size, bits, ids, [len(h) // 4 for h in held], planes)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                              [c.split()[0] for c in CHUNKS.split(", ")])

        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for name, coded in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids.append(name)
                held.append(coded + end)
                size += len(coded) // 4 + 1
                if size >= CHUNK:
                    yield row()
                    chunk, start, ids, held, size = chunk + 1, start + size, [], [], 0
        if held:
            yield row()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, bits: bool = False) -> None:
    """Encode every text, append id 0, and store the ids under ``path`` in ascending doc_id order.

    Null texts are empty; documents with a null doc_id come first, those with the same one by their text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a vocabulary file: a few MB
    order = ["doc_id", F.xxhash64("text")]
    dealt = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(_chunks(tokenizer, bits), CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = chunks.join(shards.select("shard", before.alias("before")), "shard").select(
        "shard", "chunk", (F.col("before") + F.col("start")).alias("start"), "n_ids", F.size("doc_ids").alias("n_docs"),
        F.element_at("doc_ids", 1).alias("first_doc_id"), F.element_at("doc_ids", -1).alias("last_doc_id"))
    index.write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw = unpack(row["planes"], row["n_ids"], row["bits"]).tobytes()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            ids = [raw[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(row["lengths"], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start`` (ids of all documents before it), ``n_tokens, ids`` (little-endian, 32 bits each)."""
    ship_package(spark)
    first = spark.read.parquet(f"{path}/index").where("chunk = 0").select("shard", F.col("start").alias("before"))
    chunks = spark.read.parquet(f"{path}/chunks").join(first, "shard")
    chunks = chunks.select("n_ids", "bits", "doc_ids", "lengths", "planes", (F.col("before") + F.col("start")).alias("first"))
    return chunks.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def tokens_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' ids to a table of their own in the checkpoint folder, and read it back: one row each."""
    path = work_path(docs.sparkSession, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    read = read_tokens(docs.sparkSession, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the stored token file."""
    return tokens_of(read_documents(spark, tables_dir))
