"""Price jobs: ranges, panels, aligned calendars, returns, momenta, covariance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.text import normalize_ticker
from fundspark.operators import timeseries as ts
from fundspark.plans.base import FundTables
from fundspark.plans.sql_views import CLEAN_PRICES
from fundspark.session import materialize

PORTFOLIO_WINDOW = ("2023-01-01", "2024-01-01")
CANDIDATE_WINDOW = ("2023-09-24", "2024-09-24")
N_CANDIDATES = 30
BLOCK_TICKERS = 500  # tickers of a block of the covariance matrix


def most_held(positions: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """The ``n`` tickers with the largest total held value (ties by ticker).

    A distributed top-k: each task keeps ``n`` rows of the per-ticker sums.
    """
    totals = positions.groupBy("ticker").agg(F.sum("value").alias("_held"))
    return totals.orderBy(F.desc_nulls_last("_held"), F.asc("ticker")).limit(n).select("ticker")


def universe_frame(t: FundTables, tickers: Sequence[str] | None, start: str | None = PORTFOLIO_WINDOW[0],
                   end: str | None = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Normalized, distinct universe; by default every ticker with a bar in [start, end)."""
    if tickers is None:
        return ts.in_range(t.prices, start, end).select("ticker").distinct()
    rows = [(x,) for x in tickers]
    df = t.spark.createDataFrame(rows, "ticker string")
    return df.select(normalize_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()


def universe_list(t: FundTables, tickers: Sequence[str] | None, start: str | None = PORTFOLIO_WINDOW[0],
                  end: str | None = PORTFOLIO_WINDOW[1]) -> list[str]:
    """The universe as a Python list, in the given order (needed to name pivot
    columns).  Only the names of the columns reach the driver."""
    if tickers is None:
        return [r.ticker for r in universe_frame(t, None, start, end).orderBy("ticker").collect()]
    seen: dict[str, None] = {}
    for x in tickers:
        if x is not None:
            seen.setdefault(x.strip().upper(), None)
    return list(seen)


def _bars_of(t: FundTables, tickers: Sequence[str] | None, start: str | None, end: str | None) -> DataFrame:
    bars = ts.in_range(t.prices, start, end)
    if tickers is None:
        return bars
    # The given list of tickers is broadcast: a map-side semi-join.
    return bars.join(F.broadcast(universe_frame(t, tickers)), "ticker", "left_semi")


def price_range(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Clean daily bars of the given tickers (all tickers by default) in [start, end)."""
    bars = _bars_of(FundTables(spark, tables_dir), tickers, start, end)
    return bars.select("ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume")


def price_panel(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Adjusted closes, one row per date and one column per ticker in list order
    (all tickers by name when no list is given)."""
    t = FundTables(spark, tables_dir)
    names = universe_list(t, tickers, start, end)
    bars = ts.in_range(t.prices, start, end).where(F.col("ticker").isin(names))
    wide = bars.groupBy("trade_date").pivot("ticker", names).agg(F.first("adj_close"))
    return wide.select("trade_date", *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def aligned_prices(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                   start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Tickers (all by default) on the union of their trading dates, last price carried over gaps."""
    t = FundTables(spark, tables_dir)
    aligned = ts.calendar_returns(_bars_of(t, tickers, start, end))
    return aligned.select("ticker", "trade_date", "adj_close", "filled")


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily simple return of every ticker over its own consecutive bars."""
    return ts.daily_returns(FundTables(spark, tables_dir).prices)


def panel_frame(t: FundTables, tickers: Sequence[str] | None, start: str | None,
                end: str | None) -> tuple[DataFrame, DataFrame]:
    """The universe, and its returns on the shared calendar (dates where all have one)."""
    aligned = materialize(ts.calendar_returns(_bars_of(t, tickers, start, end)), "aligned-returns")
    # A ticker of the given list without a bar counts too: no date is shared then.
    universe = aligned.select("ticker").distinct() if tickers is None else universe_frame(t, tickers)
    size = universe.agg(F.count(F.lit(1)).alias("_size"))
    per_date = aligned.groupBy("trade_date").agg(F.count("ret").alias("_n"))
    kept = per_date.join(F.broadcast(size), F.col("_n") == F.col("_size"), "left_semi")
    # One row per kept trading day of the range: bounded by its length.
    return universe, aligned.join(F.broadcast(kept), "trade_date", "left_semi").select("ticker", "trade_date", "ret")


def panel_returns(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                  start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Daily returns of a ticker universe on the dates every ticker has one."""
    return panel_frame(FundTables(spark, tables_dir), tickers, start, end)[1]


def expected_returns(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                     start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Mean daily return of each universe ticker over the shared dates."""
    universe, panel = panel_frame(FundTables(spark, tables_dir), tickers, start, end)
    means = panel.groupBy("ticker").agg(
        F.avg("ret").alias("mean_return"), F.count("ret").alias("n_dates")
    )
    return universe.join(means, "ticker", "left").select(
        "ticker", "mean_return", F.coalesce("n_dates", F.lit(0)).alias("n_dates")
    )


def return_covariance(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                      start: str = PORTFOLIO_WINDOW[0], end: str = PORTFOLIO_WINDOW[1]) -> DataFrame:
    """Sample covariance of daily returns for every ordered pair of universe tickers.

    Each ticker's deviations from its mean are kept as one array over the
    shared dates.  Tickers are dealt to blocks, and each pair of blocks is one
    key of the join, so the work is spread over tasks however many tickers
    there are.  A pair is computed once, from its two arrays, and returned in
    both orders.
    """
    universe, panel = panel_frame(FundTables(spark, tables_dir), tickers, start, end)
    series = panel.groupBy("ticker").agg(
        F.avg("ret").alias("mean"), F.sort_array(F.collect_list(F.struct("trade_date", "ret"))).alias("days")
    )
    deviations = materialize(universe.join(series, "ticker", "left").select(
        "ticker", F.transform("days", lambda day: day["ret"] - F.col("mean")).alias("dev")
    ), "return-deviations")
    blocks = max(1, -(-deviations.count() // BLOCK_TICKERS))
    dealt = deviations.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    first = dealt.select("*", F.explode(F.sequence("block", F.lit(blocks - 1).cast("long"))).alias("other"))
    second = dealt.select("ticker", "dev", F.col("block").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("block"))
    pairs = first.alias("a").join(second.alias("b"), ["block", "other"]).where(
        (F.col("block") < F.col("other")) | (F.col("a.ticker") <= F.col("b.ticker")))
    products = F.zip_with("a.dev", "b.dev", lambda x, y: x * y)
    n_dates = F.coalesce(F.size("a.dev"), F.lit(0))
    cov = pairs.select(
        F.col("a.ticker").alias("low"), F.col("b.ticker").alias("high"),
        F.when(n_dates > 1, F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (n_dates - 1)).alias("covariance"),
        F.greatest(n_dates, F.lit(0)).cast("long").alias("n_dates"),
    )
    both = F.array(F.struct(F.col("low").alias("ticker_a"), F.col("high").alias("ticker_b")),
                   F.struct(F.col("high").alias("ticker_a"), F.col("low").alias("ticker_b")))
    return cov.select(F.explode(F.array_distinct(both)).alias("pair"), "covariance", "n_dates").select(
        "pair.ticker_a", "pair.ticker_b", "covariance", "n_dates"
    )


def annual_performance(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None,
                       start: str = CANDIDATE_WINDOW[0], end: str = CANDIDATE_WINDOW[1]) -> DataFrame:
    """Annualized mean return and volatility of each ticker over [start, end)."""
    t = FundTables(spark, tables_dir)
    bars = ts.in_range(t.prices, start, end)
    if tickers is not None:
        bars = bars.join(F.broadcast(universe_frame(t, tickers)), "ticker", "left_semi")
    return ts.annual_performance(ts.daily_returns(bars))


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.momentum_windows(ts.daily_returns(FundTables(spark, tables_dir).prices))


def momentum_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 10, 20 and 30 bar mean returns of every ticker."""
    return _windows(spark, tables_dir).drop("adj_close")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momenta z-scored over all complete rows of all tickers."""
    windows = _windows(spark, tables_dir)
    kept = ts.complete_momentum_rows(windows)
    z = ts.standardize(kept, ["mom_10", "mom_20", "mom_30"], ["z_10", "z_20", "z_30"])
    return z.select("ticker", "trade_date", "z_10", "z_20", "z_30")


def momentum_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction-model features: return, standardized momenta, up-day label."""
    return ts.momentum_features(_windows(spark, tables_dir))


def direction_sequences(spark: SparkSession, tables_dir: str, steps: int = ts.SEQUENCE_STEPS) -> DataFrame:
    """Previous ``steps`` days of standardized momenta with the current label."""
    return ts.direction_sequences(momentum_features(spark, tables_dir), steps)


# --- Statements of the same results for the test suite (DuckDB) ------------

_UNIVERSE = f"""
universe AS (
  SELECT DISTINCT ticker FROM clean_prices
  WHERE trade_date >= DATE '{PORTFOLIO_WINDOW[0]}' AND trade_date < DATE '{PORTFOLIO_WINDOW[1]}')"""


def _calendar_sql(start: str, end: str) -> str:
    return f"""
bars AS (
  SELECT * FROM clean_prices
  WHERE trade_date >= DATE '{start}' AND trade_date < DATE '{end}' AND ticker IN (SELECT ticker FROM universe)),
calendar AS (SELECT DISTINCT trade_date FROM bars),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM bars GROUP BY ticker),
grid AS (SELECT f.ticker, c.trade_date FROM firsts f JOIN calendar c ON c.trade_date >= f.first_date),
aligned AS (
  SELECT g.ticker, g.trade_date,
         last_value(b.adj_close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close,
         b.adj_close IS NULL AS filled
  FROM grid g LEFT JOIN bars b USING (ticker, trade_date)),
aligned_ret AS (
  SELECT *, CASE WHEN lag(adj_close) OVER w = 0 THEN NULL
                 ELSE adj_close / lag(adj_close) OVER w - 1 END AS ret
  FROM aligned WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
kept AS (
  SELECT trade_date FROM aligned_ret GROUP BY trade_date
  HAVING count(ret) = (SELECT count(*) FROM universe)),
panel AS (SELECT ticker, trade_date, ret FROM aligned_ret JOIN kept USING (trade_date))"""


_PANEL_VIEWS = "WITH " + ",".join([CLEAN_PRICES, _UNIVERSE, _calendar_sql(*PORTFOLIO_WINDOW)]) + "\n"

PRICE_RANGE_SQL = "WITH " + CLEAN_PRICES + f"""
SELECT ticker, trade_date, open, high, low, close, adj_close, volume FROM clean_prices
WHERE trade_date >= DATE '{PORTFOLIO_WINDOW[0]}' AND trade_date < DATE '{PORTFOLIO_WINDOW[1]}'"""

ALIGNED_PRICES_SQL = _PANEL_VIEWS + "SELECT ticker, trade_date, adj_close, filled FROM aligned"

PANEL_RETURNS_SQL = _PANEL_VIEWS + "SELECT ticker, trade_date, ret FROM panel"

EXPECTED_RETURNS_SQL = _PANEL_VIEWS + """
SELECT u.ticker, avg(p.ret) AS mean_return, count(p.ret) AS n_dates
FROM universe u LEFT JOIN panel p USING (ticker) GROUP BY u.ticker"""

RETURN_COVARIANCE_SQL = _PANEL_VIEWS + """
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, c.covariance, coalesce(c.n_dates, 0) AS n_dates
FROM universe a CROSS JOIN universe b
LEFT JOIN (SELECT x.ticker AS ta, y.ticker AS tb, covar_samp(x.ret, y.ret) AS covariance, count(*) AS n_dates
           FROM panel x JOIN panel y USING (trade_date) GROUP BY ALL) c
  ON c.ta = a.ticker AND c.tb = b.ticker"""

_OWN_RETURNS = """
own AS (
  SELECT ticker, trade_date,
         last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close
  FROM src),
own_ret AS (
  SELECT ticker, trade_date, adj_close,
         CASE WHEN lag(adj_close) OVER w = 0 THEN NULL ELSE adj_close / lag(adj_close) OVER w - 1 END AS ret
  FROM own WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))"""

DAILY_RETURNS_SQL = "WITH " + CLEAN_PRICES + ", src AS (SELECT * FROM clean_prices)," + _OWN_RETURNS + """
SELECT ticker, trade_date, adj_close, ret FROM own_ret"""

ANNUAL_PERFORMANCE_SQL = "WITH " + CLEAN_PRICES + f""",
src AS (SELECT * FROM clean_prices
        WHERE trade_date >= DATE '{CANDIDATE_WINDOW[0]}' AND trade_date < DATE '{CANDIDATE_WINDOW[1]}'),""" + (
    _OWN_RETURNS
) + """
SELECT ticker, avg(ret) * 252 AS annual_return, stddev_samp(ret) * sqrt(252) AS annual_volatility,
       count(ret) AS n_returns
FROM own_ret GROUP BY ticker"""

MOMENTUM_VIEWS = "WITH " + CLEAN_PRICES + ", src AS (SELECT * FROM clean_prices)," + _OWN_RETURNS + """,
windows AS (
  SELECT ticker, trade_date, adj_close, ret,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
         THEN avg(ret) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS mom_10,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS mom_20,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN avg(ret) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS mom_30
  FROM own_ret WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
complete AS (
  SELECT * FROM windows
  WHERE adj_close IS NOT NULL AND ret IS NOT NULL AND mom_10 IS NOT NULL AND mom_20 IS NOT NULL
    AND mom_30 IS NOT NULL),
moments AS (
  SELECT avg(mom_10) m10, stddev_pop(mom_10) s10, avg(mom_20) m20, stddev_pop(mom_20) s20,
         avg(mom_30) m30, stddev_pop(mom_30) s30 FROM complete),
z AS (
  SELECT c.ticker, c.trade_date, c.ret,
         CASE WHEN s10 = 0 THEN 0 ELSE (mom_10 - m10) / s10 END AS z_10,
         CASE WHEN s20 = 0 THEN 0 ELSE (mom_20 - m20) / s20 END AS z_20,
         CASE WHEN s30 = 0 THEN 0 ELSE (mom_30 - m30) / s30 END AS z_30
  FROM complete c CROSS JOIN moments)
"""

MOMENTUM_WINDOWS_SQL = MOMENTUM_VIEWS + "SELECT ticker, trade_date, ret, mom_10, mom_20, mom_30 FROM windows"

STANDARDIZE_FEATURES_SQL = MOMENTUM_VIEWS + "SELECT ticker, trade_date, z_10, z_20, z_30 FROM z"

MOMENTUM_FEATURES_SQL = MOMENTUM_VIEWS + """
SELECT ticker, trade_date, ret, z_10 AS mom_10, z_20 AS mom_20, z_30 AS mom_30,
       CAST(CASE WHEN ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM z"""


def write_momentum_features(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the direction-model feature table, partitioned by ticker."""
    from fundspark.sources.files import write_result

    return write_result(momentum_features(spark, tables_dir), f"{out_dir}/momentum_features", partition_by=["ticker"])
