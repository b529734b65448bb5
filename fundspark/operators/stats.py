"""Whole-table statistics that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.operators.ranking import ordered_position


def exact_quantile(values: DataFrame, value: str, q: float, weight: str | None = None,
                   out: str = "quantile") -> DataFrame:
    """Exact quantile of the non-null ``value``s with linear interpolation.

    ``weight`` gives how many rows each value stands for, so callers may
    pre-aggregate repeats (one row per fund instead of one per payment).
    Returns one row with ``out`` (null without values) and ``n`` (the number
    of non-null values counted with their weights).

    The order statistics are found with a range-partitioned cumulative count
    and two filters, so no task collects the values; the result is computed
    lazily on the cluster.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    distinct = (
        values.where(F.col(value).isNotNull())
        .select(F.col(value).alias("_v"), w.alias("_w"))
        .groupBy("_v")
        .agg(F.sum("_w").alias("_w"))
    )
    positioned = ordered_position(distinct, [F.col("_v").asc()], weight="_w", out="_before")
    # Summed from the stored, positioned rows: the input is not computed again.
    total = positioned.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("n"))
    h = (F.col("n") - 1) * F.lit(float(q))
    ranked = positioned.crossJoin(F.broadcast(total)).select(
        "_v", "_before", (F.col("_before") + F.col("_w")).alias("_after"),
        F.floor(h).cast("long").alias("_lo"), F.ceil(h).cast("long").alias("_hi"), h.alias("_h"), "n",
    )
    hits = ranked.where(
        ((F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_after")))
        | ((F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_after")))
    )
    picked = hits.agg(
        F.max(F.when((F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_after")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_after")), F.col("_v"))).alias("_vhi"),
        F.max("_h").alias("_h"),
        F.max("_lo").alias("_lo"),
    )
    result = picked.select(
        (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias(out)
    )
    return result.crossJoin(total)
