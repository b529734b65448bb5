"""How strongly funds move with the market indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import timeseries as ts
from fundspark.plans.base import FundTables
from fundspark.plans.prices import DAILY_RETURNS_SQL
from fundspark.sources.files import write_result


def moves(returns: DataFrame, name: str) -> DataFrame:
    """The returns other than null and -1, which only a price recorded as 0 gives."""
    return returns.where(F.col("ret") != -1).withColumnRenamed("ret", name)


def exposure(fund_returns: DataFrame, indicator_returns: DataFrame) -> DataFrame:
    """Beta and correlation of every fund with every indicator over the dates on which both have a return.

    A figure is null where one of the two series it divides by has fewer than two dates or doesn't vary.  Every pair of
    dates goes straight into the sums of its task, so only one row per fund and indicator and task is shuffled.
    """
    pairs = fund_returns.join(indicator_returns, "trade_date")
    sums = pairs.groupBy("ticker", "position", "name").agg(
        F.count(F.lit(1)).alias("n_dates"), F.covar_samp("fund", "indicator").alias("_cov"),
        F.stddev_samp("fund").alias("_fund"), F.stddev_samp("indicator").alias("_indicator"),
        (F.min("fund") < F.max("fund")).alias("_fund_varies"), (F.min("indicator") < F.max("indicator")).alias("_varies"))
    beta = F.when(F.col("_varies"), F.try_divide(F.col("_cov"), F.col("_indicator") ** 2))
    correlation = F.try_divide(F.col("_cov"), F.col("_fund") * F.col("_indicator"))
    bounded = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return sums.select("ticker", "position", "name", "n_dates", beta.alias("beta"),
                       F.when(F.col("_varies") & F.col("_fund_varies"), bounded).alias("correlation"))


def indicator_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beta and correlation of every fund with each catalogued indicator, from their daily returns."""
    t = FundTables(spark, tables_dir)
    bars = t.raw("indicator_bars").select(F.col("symbol").alias("ticker"), "trade_date", F.col("close").alias("adj_close"))
    indicators = moves(ts.daily_returns(bars), "indicator").withColumnRenamed("ticker", "symbol").join(
        t.raw("indicator_catalog"), "symbol").select("position", "name", "trade_date", "indicator")
    funds = moves(ts.daily_returns(t.prices), "fund").select("ticker", "trade_date", "fund")
    return exposure(funds, indicators)


def write_indicator_exposure(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the exposure table (overwritten on rerun)."""
    return write_result(indicator_exposure(spark, tables_dir), f"{out_dir}/indicator_exposure")


INDICATOR_EXPOSURE_SQL = f"""
WITH fund AS (SELECT ticker, trade_date, ret FROM ({DAILY_RETURNS_SQL}) d WHERE ret <> -1),
carried AS (
  SELECT symbol, trade_date, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px
  FROM indicator_bars),
moved AS (
  SELECT symbol, trade_date, px / nullif(lag(px) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS ret FROM carried)
SELECT f.ticker, c.position, c.name, count(*) AS n_dates,
       CASE WHEN min(m.ret) < max(m.ret) THEN covar_samp(f.ret, m.ret) / var_samp(m.ret) END AS beta,
       CASE WHEN min(m.ret) < max(m.ret) AND min(f.ret) < max(f.ret) THEN corr(f.ret, m.ret) END AS correlation
FROM fund f JOIN moved m USING (trade_date) JOIN indicator_catalog c USING (symbol)
WHERE m.ret <> -1
GROUP BY f.ticker, c.position, c.name"""
