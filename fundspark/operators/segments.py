"""Growth/value segmentation of listed paying funds and their ranking.

A fund is *growth* (risk-taking, segment 1) when its risk composite is above
the table-wide threshold or its one-year return per unit of market cap is in
the top fifth; otherwise it is *value* (safe, segment 0).  The thresholds are
taken over payment rows, so frequent payers weigh more, as the screen
intends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.operators.ranking import rank_within
from fundspark.operators.stats import exact_quantile

PREFERENCES = {"risk_taking": 1, "safe": 0}
GROWTH_QUANTILE = 0.8
RISK_SHARPE_WEIGHT = -0.5  # weight of the mean Sharpe score in the risk threshold


def preference_segment(preference: str) -> int:
    """Segment of an investor preference; an unknown preference is an error."""
    try:
        return PREFERENCES[preference]
    except KeyError:
        raise ValueError(f"unknown preference {preference!r}; expected one of {sorted(PREFERENCES)}") from None


def training_rows(payments: DataFrame, decayed: DataFrame) -> DataFrame:
    """Each payment with its fund's decayed metrics (inner join on ticker)."""
    return payments.join(decayed.drop("n_rows"), "ticker").select(
        "div_id", "ticker", "amount", "ex_date", "ret_1y", "sharpe_z", "vol_z", "drawdown_z"
    )


def return_per_cap(ret_1y: Column, market_cap: Column) -> Column:
    """One-year return per unit of market cap; null for a zero or missing cap."""
    return F.try_divide(ret_1y, market_cap)


def fund_level_rows(decayed: DataFrame, payments: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per (fund, security row) with the number of payments it stands for.

    Every labelled row of a fund carries the same metrics and ratio, so the
    thresholds can be computed from these rows weighted by ``n_payments``
    instead of from the payment fan-out.
    """
    paid = payments.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_payments"))
    return (
        paid.join(decayed.drop("n_rows"), "ticker")
        .join(securities.select("ticker", "market_cap"), "ticker")
        .withColumn("ratio", return_per_cap(F.col("ret_1y"), F.col("market_cap")))
    )


def label_thresholds(fund_rows: DataFrame, q: float = GROWTH_QUANTILE) -> DataFrame:
    """Whole-table means, the risk threshold and the exact growth quantile (one row)."""
    n = F.col("n_payments")

    def wmean(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c) * n), F.sum(F.when(F.col(c).isNotNull(), n)))

    means = fund_rows.agg(
        wmean("sharpe_z").alias("mean_sharpe"),
        wmean("vol_z").alias("mean_vol"),
        wmean("drawdown_z").alias("mean_drawdown"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_rows"),
    ).withColumn(
        "risk_threshold",
        F.lit(RISK_SHARPE_WEIGHT) * F.col("mean_sharpe") + F.col("mean_vol") + F.col("mean_drawdown"),
    )
    growth = exact_quantile(fund_rows, "ratio", q, weight="n_payments", out="growth_threshold").drop("n")
    return means.crossJoin(growth).select(
        "mean_sharpe", "mean_vol", "mean_drawdown", "risk_threshold", "growth_threshold", "n_rows"
    )


def risk_composite(df: DataFrame) -> Column:
    return -F.col("sharpe_z") + F.col("vol_z") + F.col("drawdown_z")


def flag_rows(fund_rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add risk_flag, growth_flag and segment to each fund row (null compares give 0)."""
    t = F.broadcast(thresholds.select("risk_threshold", "growth_threshold"))
    return (
        fund_rows.crossJoin(t)
        .withColumn("risk_flag", F.when(risk_composite(fund_rows) > F.col("risk_threshold"), 1).otherwise(0))
        .withColumn("growth_flag", F.when(F.col("ratio") > F.col("growth_threshold"), 1).otherwise(0))
        .withColumn("segment", F.greatest("risk_flag", "growth_flag"))
        .drop("risk_threshold", "growth_threshold")
    )


def fund_segments(flagged: DataFrame) -> DataFrame:
    """One row per fund.  A fund listed under several security rows takes the
    row with the highest ratio (the one that decides its growth flag) and
    counts the payments of all its rows."""
    best = F.max(
        F.struct(
            F.col("ratio").isNotNull().alias("_has"),
            F.col("ratio").alias("_ratio"),
            F.col("market_cap").isNotNull().alias("_hasc"),
            F.col("market_cap").alias("market_cap"),
            F.col("ratio").alias("ratio"),
            F.col("risk_flag").alias("risk_flag"),
            F.col("growth_flag").alias("growth_flag"),
            F.col("segment").alias("segment"),
        )
    ).alias("b")
    return flagged.groupBy("ticker").agg(
        best,
        F.sum("n_payments").alias("n_payments"),
        F.first("ret_1y").alias("ret_1y"),
        F.first("sharpe_z").alias("sharpe_z"),
        F.first("vol_z").alias("vol_z"),
        F.first("drawdown_z").alias("drawdown_z"),
    ).select(
        "ticker", "b.market_cap", "b.ratio", "b.risk_flag", "b.growth_flag", "b.segment", "n_payments",
        "ret_1y", "sharpe_z", "vol_z", "drawdown_z",
    )


def risk_return_score(df: DataFrame) -> Column:
    """-0.5 Sharpe + 0.3 volatility + 0.2 drawdown + 0.5 one-year return."""
    return (
        F.lit(-0.5) * F.col("sharpe_z") + F.lit(0.3) * F.col("vol_z")
        + F.lit(0.2) * F.col("drawdown_z") + F.lit(0.5) * F.col("ret_1y")
    )


def recommend_funds(segments: DataFrame) -> DataFrame:
    """Rank funds within each segment by score (descending, nulls last, ties by ticker)."""
    scored = segments.select(
        F.col("segment").cast("int").alias("segment"),
        F.when(F.col("segment") == 1, "risk_taking").otherwise("safe").alias("preference"),
        "ticker", "ret_1y", risk_return_score(segments).alias("score"),
    )
    ranked = rank_within(scored, [F.col("score").desc_nulls_last(), F.col("ticker").asc()], ["segment"])
    return ranked.select("segment", "preference", "ticker", "ret_1y", "score", "rank")
