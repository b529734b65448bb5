"""Reproducible train/test assignment and stratified folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.operators.ranking import ordered_position

_TWO_63 = float(2**63)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the columns.

    It depends only on the row's values and the seed, so the assignment is
    the same whatever the partitioning or the order of the rows.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.abs(h.cast("double")) / F.lit(_TWO_63)


def holdout_split(df: DataFrame, key: Sequence[str], test_fraction: float, seed: int = 42,
                  group: str | None = None, out: str = "is_test") -> DataFrame:
    """Mark about ``test_fraction`` of rows as test rows.

    With ``group``, every row of a group shares the assignment (for example a
    split by fund, so one fund's identical features never land on both sides).
    """
    cols = [group] if group else list(key)
    return df.withColumn(out, unit_hash(seed, *cols) < F.lit(float(test_fraction)))


def stratified_folds(df: DataFrame, label: str, order: Sequence[Column | str], k: int = 5,
                     out: str = "fold") -> DataFrame:
    """Cut each class, in ``order``, into ``k`` contiguous blocks whose sizes
    differ by at most one, the larger blocks first.

    Positions come from a range-partitioned sort, so a class is never held by
    one task; the fold follows arithmetically from position and class size.
    """
    positioned = ordered_position(df, order, [label], out="_pos")
    # Counted from the stored, positioned rows: ``df`` is not computed again.
    sizes = positioned.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / F.when(q == 0, 1).otherwise(q))
    )
    return positioned.join(F.broadcast(sizes), label).withColumn(out, fold.cast("int")).drop("_pos", "_n")
