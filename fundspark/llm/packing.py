"""Pack tokenized documents into training sequences by harmonic classes.

The class of a piece is how many pieces of its length fit into a sequence: class k holds the lengths in
(capacity / (k + 1), capacity / k], and any k of them share a sequence.  So a worker fills the sequences of
each class by counting to k, knows nothing of other workers, and keeps only one open sequence per class.

Padding is avoided by where documents are cut.  Whole sequences come first; of the rest, the longest piece
of exactly ``capacity // k`` ids is cut off, until what is left is short enough for its class to fit it closely.

The sequences that a worker leaves open go, piece by piece, to fewer workers that do the same.  The last
one joins what is then left (a few hundred sequences at most) end to end, and cuts it into full sequences
and powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.text import read_documents, small_batches
from fundspark.llm.words import SeparateWordEncoder
from fundspark.session import materialize, ship_package

CAPACITY = 4096
END_ID = 2
#: From this class on a piece is no longer cut: it is at most 1/16 shorter than its share of the sequence.
CLOSE = 16
#: Pieces of open sequences that one worker takes.
LEFT_ROWS = 250_000
PLACED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes  # four bytes each

    @property
    def length(self) -> int:
        return len(self.ids) // 4


def cuts(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces, in order, that a document of ``n`` ids is cut into."""
    lengths = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // (rest + 1) + 1  # the first class with an exact length within the rest
        lengths.append(rest if k > CLOSE else capacity // k)
        rest -= lengths[-1]
    return lengths


def _pieces(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    start, total = 0, len(ids) // 4
    for length in cuts(total, capacity):
        yield Piece(doc_id, start, total, ids[4 * start:4 * (start + length)])
        start += length


Placed = tuple[Piece, int | None, int | None]


def _in_sequence(pieces: Iterable[Piece], sequence: int) -> Iterator[Placed]:
    offset = 0
    for piece in pieces:
        yield piece, sequence, offset
        offset += piece.length


def _filled(pieces: Iterable[Piece], first: int, capacity: int, last: bool) -> Iterator[Placed]:
    """Give each piece its sequence, numbered from ``first``, and its offset; those of open sequences have none."""
    open_: dict[int, list[Piece]] = {}
    for piece in pieces:
        k = capacity // piece.length
        held = open_.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            yield from _in_sequence(open_.pop(k), first)
            first += 1
    left = [piece for _, held in sorted(open_.items()) for piece in held]
    yield from _joined(left, first, capacity) if last else ((piece, None, None) for piece in left)


def _joined(pieces: list[Piece], sequence: int, capacity: int) -> Iterator[Placed]:
    """Lay the pieces end to end, and cut them where a sequence is full: the last ones are powers of two."""
    total, room, offset = sum(p.length for p in pieces), 0, 0
    for doc_id, start, doc_tokens, ids in pieces:
        while ids:
            if not room:
                room, offset = (capacity if total >= capacity else 1 << total.bit_length() - 1), 0
                total, sequence = total - room, sequence + 1
            piece = Piece(doc_id, start, doc_tokens, ids[:4 * room])
            yield piece, sequence, offset
            start, ids = start + piece.length, ids[4 * room:]
            room, offset = room - piece.length, offset + piece.length


def _rows(placed: Iterator[Placed], at_once: int = 1_000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PLACED.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    rows = []
    for p, sequence, offset in placed:
        rows.append((p.doc_id, p.start, p.length, p.doc_tokens, sequence, offset, p.ids))
        if len(rows) == at_once:
            yield batch(rows)
            rows = []
    if rows:
        yield batch(rows)


def _first_sequence(level: int) -> int:
    """Numbers of each level and worker are apart: up to 2^31 sequences each."""
    return level << 56 | TaskContext.get().partitionId() << 31


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents ``(doc_id, text)`` -> one row for each piece: ``doc_id, start`` (ids of its document before it),
    ``length, doc_tokens`` (of the whole document), ``sequence_id, offset`` (in the sequence), ``ids`` (little-endian, 32 bits each).

    The tokenizer is one that drops white space.  Each document ends with ``end_id``, so a null or empty text is one
    id long.  Repeated rows and rows with a null doc_id are packed like any other; other columns play no part; an
    empty table gives no rows.  Which documents share a sequence depends on how the table is dealt to workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a vocabulary file: a few MB
    end = end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SeparateWordEncoder.shared(tokenizer.value)

        def pieces() -> Iterator[Piece]:
            for batch in small_batches(batches, 2_000):  # the more texts at once, the more words they share
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    yield from _pieces(doc_id, ids + end, capacity)

        yield from _rows(_filled(pieces(), _first_sequence(0), capacity, False))

    def again(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (Piece(*row) for batch in small_batches(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            yield from _rows(_filled(pieces, _first_sequence(level), capacity, last))
        return run

    levels = [materialize(docs.select("doc_id", "text").mapInArrow(encoded, PLACED), "pieces")]
    workers, last = 1 << 20, False
    while not last:
        left = levels[-1].where(F.col("sequence_id").isNull()).select("doc_id", "start", "doc_tokens", "ids")
        workers = min(-(-left.count() // LEFT_ROWS), workers // 2)
        last = workers <= 1
        levels.append(materialize(left.repartition(max(workers, 1)).mapInArrow(again(len(levels), last), PLACED), "pieces"))
    return reduce(DataFrame.unionAll, levels).where(F.col("sequence_id").isNotNull())


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read_documents(spark, tables_dir), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
