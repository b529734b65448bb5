"""Exponentially time-decayed fund metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECAYED_METRICS = ["ret_1y", "sharpe_z", "vol_z", "drawdown_z"]
DEFAULT_RATE = 0.01  # per day: a half-life of about 69 days


# Weighted sums are accumulated as exact decimals: a floating-point sum
# depends on the order in which partial sums meet after the shuffle, and the
# growth label compares these means with a quantile of themselves, so every
# recomputation (another branch of the plan, a retried task) must give
# bit-identical values.
EXACT_SUM = "decimal(38,18)"


def exact_sum(c):
    return F.sum(c.cast(EXACT_SUM)).cast("double")


def daily_sums(scores: DataFrame, metrics: Sequence[str] = DECAYED_METRICS) -> DataFrame:
    """Per fund and day: number of snapshots, and each metric's sum and count of values.

    Combined in every task before the shuffle, so a fund with a third of all
    snapshots sends one row per task and day, and then has one row per day.
    """
    sums = [a for m in metrics for a in (exact_sum(F.col(m)).alias(m), F.count(m).alias(f"_n_{m}"))]
    return scores.groupBy("ticker", "as_of").agg(F.count(F.lit(1)).alias("n_rows"), *sums)


def means_of_sums(sums: DataFrame, rate: float = DEFAULT_RATE, metrics: Sequence[str] = DECAYED_METRICS) -> DataFrame:
    """Decayed mean per fund from its :func:`daily_sums`; a metric with any missing value is missing.

    ``weight = exp(-rate * age)``, with the age counted from the fund's own latest day.
    """
    latest = F.max("as_of").over(Window.partitionBy("ticker"))
    weighted = sums.withColumn("_weight", F.exp(F.lit(-float(rate)) * F.datediff(latest, "as_of")))
    weight = F.col("_weight")
    grouped = weighted.groupBy("ticker").agg(
        exact_sum(weight * F.col("n_rows")).alias("_sw"), F.sum("n_rows").alias("n_rows"),
        *[exact_sum(weight * F.col(m)).alias(m) for m in metrics], *[F.sum(f"_n_{m}").alias(f"_n_{m}") for m in metrics])
    means = [F.when(F.col(f"_n_{m}") == F.col("n_rows"), F.try_divide(F.col(m), F.col("_sw"))).alias(m) for m in metrics]
    return grouped.select("ticker", *means, "n_rows")


def decayed_fund_metrics(clean_scores: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Per fund: decayed ret_1y, sharpe_z, vol_z, drawdown_z and its row count.

    Ages count from the fund's own latest snapshot.  The means are the same as
    with ages from the table's latest date (all weights of a fund differ by
    one factor), and the newest weight is always 1, however old the fund's data.
    """
    return means_of_sums(daily_sums(clean_scores), rate)
