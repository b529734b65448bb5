"""What the corpus operators share: reading tables, words, and Arrow helpers.

A *word* is a run of bytes other than the six ASCII spaces (space and
``\\t\\n\\v\\f\\r``), which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundspark.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Words of a text as a long; 0 for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")


def texts_as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def _return_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


_HELD: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What tasks of one kind share in a worker process: the first one makes it, a task of another kind frees it."""
    if key not in _HELD:
        free_held()
        _HELD[key] = make()
    return _HELD[key]


def free_held() -> None:
    """Drop what earlier tasks left in this worker process."""
    if _HELD:
        _HELD.clear()
        _return_memory()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that a task never holds Python copies of a whole batch of texts.

    After the last row freed memory goes back to the system.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    _return_memory()


def fold_of(key: Column | str, folds: int) -> Column:
    """A stable fold 0..folds-1 of each row: crc32 of the key as text (a null key is the empty text)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds


def columns_of(names: Iterable[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots and other signs."""
    return [F.col("`" + n.replace("`", "``") + "`") for n in names]


def free_name(df: DataFrame, base: str) -> str:
    """``base`` with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def with_text_column(docs: DataFrame, out: str, kind: str, scorer: Callable[[], Callable[[list[bytes]], pa.Array]]) -> DataFrame:
    """Add (or replace) column ``out``, computed from ``text`` in Python workers.

    ``scorer`` is called once for each task and gives the function from a few texts (null as empty) to their values.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c != out]
    text = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_held()
        score = scorer()
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, score(texts_as_bytes(batch.column(text)))], [*batch.schema.names, "out"])

    # Spark doesn't pass columns with a dot in their name to Python: they go by number.
    kept = docs.select(*columns_of(names)).toDF(*(f"c{i}" for i in range(len(names))))
    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("out", kind)).toDF(*names, out)
