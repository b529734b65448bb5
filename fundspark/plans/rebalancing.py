"""What every portfolio should buy and sell to reach its investor's target return at the least risk.

All portfolios choose from the same few candidate funds, so the efficient frontier is computed once, from at
most ``N_CANDIDATES`` return series.  A portfolio's weights then follow from its target by a lookup between two
corners of the frontier: one pass over the portfolios, without a solver in any row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import portfolio as pf
from fundspark.operators import timeseries as ts
from fundspark.operators.frontier import Frontier, corner_portfolios
from fundspark.plans.base import FundTables
from fundspark.plans.prices import CANDIDATE_WINDOW, N_CANDIDATES, most_held, panel_frame
from fundspark.sources.files import write_result

#: A mix may miss the wanted return by this much.
RETURN_SLACK = 1e-6


def candidate_frontier(t: FundTables, candidates: Sequence[str] | None = None, start: str = CANDIDATE_WINDOW[0],
                       end: str = CANDIDATE_WINDOW[1]) -> tuple[list[str], Frontier | None]:
    """The candidates that have a price in [start, end), in order, and their annual frontier.

    There is none with fewer than two dates on which all of them have a return.
    """
    wanted = most_held(t.positions, N_CANDIDATES) if candidates is None else t.spark.createDataFrame(
        [(c.strip().upper(),) for c in candidates], "ticker string").distinct()
    bars = ts.in_range(t.prices, start, end).where(F.col("adj_close").isNotNull())
    tickers = sorted(r.ticker for r in bars.join(F.broadcast(wanted), "ticker", "left_semi").select("ticker").distinct().collect())
    if not tickers:
        return tickers, None
    # At most one row per candidate and trading day of the window.
    panel = panel_frame(t, tickers, start, end)[1].toPandas().pivot(index="trade_date", columns="ticker", values="ret")
    if len(panel) < 2:
        return tickers, None
    returns = panel[tickers].to_numpy(float)
    return tickers, corner_portfolios(returns.mean(axis=0) * ts.TRADING_DAYS,
                                      np.atleast_2d(np.cov(returns, rowvar=False)) * ts.TRADING_DAYS)


def _values(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def frontier_weights(budgets: DataFrame, frontier: Frontier) -> DataFrame:
    """Add ``weights`` (in the order of the candidates) and ``within_limits`` to rows with ``target_return`` and ``max_volatility``.

    Without a target, or with one below its return, the corner of least risk is taken; a target out of reach gets the
    fund with the highest return.
    """
    last = len(frontier.returns) - 1
    corners = F.array(*[F.struct(F.lit(float(r)).alias("ret"), F.lit(float(v)).alias("variance"), F.lit(float(c)).alias("shared"), _values(w).alias("weights"))
                        for r, v, c, w in zip(frontier.returns, frontier.variances, frontier.next_covariances, frontier.weights, strict=True)])
    target = F.when(F.isnan("target_return"), None).otherwise(F.col("target_return"))
    cap = F.when(F.isnan("max_volatility"), None).otherwise(F.col("max_volatility"))
    below = F.greatest(F.size(F.filter(_values(frontier.returns), lambda r: r <= target)), F.lit(1))
    # One row of corners: a few dozen at most.
    table = budgets.sparkSession.range(1).select(corners.alias("_corners"))
    rows = budgets.crossJoin(F.broadcast(table)).withColumn("_below", F.when(target.isNull(), 1).otherwise(below))
    rows = rows.withColumn("_low", F.element_at("_corners", F.col("_below"))).withColumn(
        "_high", F.element_at("_corners", F.least(F.col("_below") + 1, F.lit(last + 1))))
    low, high = F.col("_low"), F.col("_high")
    way = F.coalesce(F.try_divide(target - low["ret"], high["ret"] - low["ret"]), F.lit(0.0))
    rows = rows.withColumn("_way", F.least(F.greatest(way, F.lit(0.0)), F.lit(1.0)))
    way = F.col("_way")
    variance = (1 - way) ** 2 * low["variance"] + 2 * way * (1 - way) * low["shared"] + way ** 2 * high["variance"]
    reached = low["ret"] * (1 - way) + high["ret"] * way
    met = (target.isNull() | (reached >= target - RETURN_SLACK)) & (cap.isNull() | (F.sqrt(F.greatest(variance, F.lit(0.0))) <= cap))
    weights = F.zip_with(low["weights"], high["weights"], lambda a, b: a * (1 - way) + b * way)
    return rows.select(*budgets.columns, weights.alias("weights"), met.alias("within_limits"))


def rebalance_plan(spark: SparkSession, tables_dir: str, candidates: Sequence[str] | None = None,
                   start: str = CANDIDATE_WINDOW[0], end: str = CANDIDATE_WINDOW[1]) -> DataFrame:
    """One row per portfolio and fund that it holds or may buy: current value, target weight and the trade between them.

    A portfolio's trades sum to its new cash.  ``within_limits`` tells whether its mix reaches the target return and
    stays below the highest volatility (a missing limit is met).  Without two shared return dates of the candidates
    there is no plan: weight, trade and within_limits are null.
    """
    t = FundTables(spark, tables_dir)
    tickers, frontier = candidate_frontier(t, candidates, start, end)
    budgets = pf.rebalance_budget(t.positions, t.raw("goals")).select("portfolio_id", "budget", "target_return", "max_volatility")
    if frontier is None:
        planned = budgets.select("*", F.lit(None).cast("array<double>").alias("weights"), F.lit(None).cast("boolean").alias("within_limits"))
    else:
        planned = frontier_weights(budgets, frontier)
    # Positions and candidates meet in the row of their portfolio, so a fund in very many portfolios is no hot key.
    held = t.positions.groupBy("portfolio_id").agg(F.map_from_entries(F.collect_list(
        F.struct("ticker", F.coalesce("value", F.lit(0.0))))).alias("held"))
    chosen = F.array(*map(F.lit, tickers)).cast("array<string>")
    rows = planned.join(held, "portfolio_id").select(
        "portfolio_id", "budget", "within_limits", "held", "weights", F.explode(F.array_union(F.map_keys("held"), chosen)).alias("ticker"))
    place = F.array_position(chosen, F.col("ticker")).cast("int")
    weight = F.when(F.col("weights").isNotNull(), F.when(place > 0, F.get("weights", place - 1)).otherwise(0.0))
    value = F.coalesce(F.try_element_at("held", F.col("ticker")), F.lit(0.0))
    return rows.select("portfolio_id", "ticker", value.alias("current_value"), weight.alias("weight"),
                       (weight * F.col("budget") - value).alias("trade"), "within_limits")


def write_rebalance_plan(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the plan table (overwritten on rerun)."""
    return write_result(rebalance_plan(spark, tables_dir), f"{out_dir}/rebalance_plan")
