"""Ordering operators: positions in a global order, per-key winners, top-k.

Ranks over a whole table (or over a handful of groups, such as the two
investment segments) are computed from a range-partitioned sort: every task
numbers its own slice and a small table of per-slice counts turns local
numbers into global ones.  No task ever holds a whole group, which a
``Window.partitionBy(segment)`` would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.session import materialize

_PID = "_slice"


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def ordered_position(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    weight: str | None = None,
    out: str = "position",
) -> DataFrame:
    """Add the 0-based position of each row in ``order`` within ``partition_by``.

    With ``weight`` the position is the sum of the weights of all earlier rows
    (a cumulative count for rows standing for several), otherwise the number
    of earlier rows.  ``order`` should be total (end with a unique key) for
    reproducible results.
    """
    keys = [F.col(p).asc_nulls_first() for p in partition_by] + [_sort_key(o) for o in order]
    if weight is None:
        return _row_position(df, keys, partition_by, out)
    w = F.col(weight).cast("long")
    sliced = materialize(df.repartitionByRange(*keys).withColumn(_PID, F.spark_partition_id()).withColumn("_pw", w),
                         "slices")
    local = Window.partitionBy(_PID, *partition_by).orderBy(*[_sort_key(o) for o in order])
    numbered = sliced.withColumn(
        "_local", F.coalesce(F.sum("_pw").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    totals = sliced.groupBy(*partition_by, _PID).agg(F.sum("_pw").alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        numbered.join(offsets, [*partition_by, _PID])
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop(_PID, "_pw", "_local", "_offset")
    )


def _row_position(df: DataFrame, keys: list[Column], partition_by: Sequence[str], out: str) -> DataFrame:
    """Unweighted positions: after the range shuffle each task sorts its slice
    and numbers it with a per-partition row id; a small table of per-slice
    first ids and counts turns local numbers into positions.  One shuffle of
    the data (plus the sampling pass that sets the ranges)."""
    # Slice ids and row ids depend on the physical partitioning, which
    # adaptive execution may coalesce differently for each reader of a
    # shuffle; storing them once makes every later pass see the same ids.
    sliced = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id()),
        "slices",
    )
    totals = sliced.groupBy(*partition_by, _PID).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    # One row per (group, slice): bounded by groups x partitions.
    return (
        sliced.join(F.broadcast(offsets), [*partition_by, _PID])
        .withColumn(out, F.col("_offset") + F.col("_rid") - F.col("_first"))
        .drop(_PID, "_rid", "_first", "_offset")
    )


def rank_within(df: DataFrame, order: Sequence[Column | str], partition_by: Sequence[str] = (),
                out: str = "rank") -> DataFrame:
    """Row number (1-based, no ties) within ``partition_by`` by ``order``."""
    return ordered_position(df, order, partition_by, out=out).withColumn(out, (F.col(out) + 1).cast("int"))


def best_row_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (the caller drops rows it
    does not want to compete, such as null scores).  Spark plans this as a
    per-key window with a group limit, shuffling by key only."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_row_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column | str]) -> DataFrame:
    """The earliest row of each key; unlike ``dropDuplicates`` the choice is defined."""
    return best_row_per_key(df, key, [_sort_key(o) for o in order])


def last_n_per_key(df: DataFrame, key: str, order: Column | str, n: int, out: str = "recency") -> DataFrame:
    """The ``n`` latest rows of each key, numbered 1 for the latest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc() if isinstance(order, str) else order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank 1..k.

    ``orderBy().limit()`` is planned as a distributed top-k (each task keeps
    k rows), so only k rows per task travel; the final numbering runs on at
    most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
