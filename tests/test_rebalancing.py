"""Rebalancing plans: the frontier against a search over a weight grid, and the plan's arithmetic."""

from __future__ import annotations

import datetime
from itertools import product

import numpy as np
import pytest

from fundspark.operators.frontier import corner_portfolios
from fundspark.plans.rebalancing import frontier_weights, rebalance_plan


def annual(n=4, seed=3):
    returns = np.random.default_rng(seed).normal(0.0004, 0.01, (200, n)) * np.linspace(0.5, 2, n) + np.linspace(0, 0.0008, n)
    return returns.mean(axis=0) * 252, np.cov(returns, rowvar=False) * 252


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_no_mix_of_a_grid_is_calmer(spark, seed):
    mean, cov = annual(seed=seed)
    grid = np.array([w for w in product(np.linspace(0, 1, 26), repeat=4) if abs(sum(w) - 1) < 1e-9])
    risk = np.sqrt(np.einsum("ij,jk,ik->i", grid, cov, grid))
    targets = [None, -1.0, *np.linspace(mean.min(), mean.max(), 9).tolist(), float(mean.max()) + 0.1]
    rows = spark.createDataFrame([(i, t, 0.2) for i, t in enumerate(targets)], "portfolio_id long, target_return double, max_volatility double")
    for r in frontier_weights(rows, corner_portfolios(mean, cov)).collect():
        w = np.array(r.weights)
        assert abs(w.sum() - 1) < 1e-9 and (w >= 0).all()
        floor = -np.inf if r.target_return is None else r.target_return
        if floor > mean.max():
            assert w[mean.argmax()] == 1 and not r.within_limits
            continue
        volatility = np.sqrt(w @ cov @ w)
        assert w @ mean >= floor - 1e-6
        assert volatility <= risk[grid @ mean >= floor - 1e-12].min() * 1.001
        assert r.within_limits == (volatility <= 0.2)


def test_one_fund_and_equal_funds():
    for returns in (np.array([[0.1], [0.2]]), np.array([[0.1, 0.1], [0.2, 0.2], [0.0, 0.0]])):
        f = corner_portfolios(returns.mean(axis=0), np.atleast_2d(np.cov(returns, rowvar=False)))
        assert np.allclose(f.weights.sum(axis=1), 1) and np.allclose(f.returns, returns[:, 0].mean())


def tables(spark, folder, bars):
    """Made-up portfolios: one with goals, one without, one whose positions have no value."""
    holdings = [(1, "AAA", 100.0), (1, "OLD", 50.0), (2, " bbb", 10.0), (3, "CCC", None), (2, "BBB", 5.0)]
    spark.createDataFrame(holdings, "portfolio_id long, ticker string, value double").write.parquet(f"{folder}/holdings.parquet")
    spark.createDataFrame([(1, 0.05, 0.5, 30.0), (3, 9.0, None, None)], "portfolio_id long, target_return double, max_volatility double, new_cash double").write.parquet(f"{folder}/goals.parquet")
    rng, rows, day = np.random.default_rng(1), [], datetime.date(2024, 1, 1)
    for ticker in ("AAA", "BBB", "CCC"):
        price = 10.0
        for i in range(bars):
            price *= 1 + float(rng.normal(0.001, 0.01))
            d = day + datetime.timedelta(days=i)
            rows.append((ticker, d, price, price, price, price, price, 1, datetime.datetime(2024, 9, 1)))
    spark.createDataFrame(rows, "ticker string, trade_date date, open double, high double, low double, close double, adj_close double, volume long, loaded_at timestamp").write.parquet(f"{folder}/prices.parquet")


def test_trades_sum_to_new_cash(spark, scratch):
    tables(spark, scratch, 60)
    plan = {(r.portfolio_id, r.ticker): r for r in rebalance_plan(spark, scratch).collect()}
    assert set(plan) == {(p, t) for p in (1, 2, 3) for t in ("AAA", "BBB", "CCC")} | {(1, "OLD")}
    for p, cash in ((1, 30.0), (2, 0.0), (3, 0.0)):
        own = [r for (i, _), r in plan.items() if i == p]
        assert sum(r.weight for r in own) == pytest.approx(1) and sum(r.trade for r in own) == pytest.approx(cash)
    assert plan[1, "OLD"].weight == 0 and plan[1, "OLD"].trade == -50 and plan[2, "BBB"].current_value == 15
    assert {r.within_limits for (p, _), r in plan.items() if p == 3} == {False}  # nothing returns 900 % a year


def test_without_shared_dates_there_is_no_plan(spark, scratch):
    tables(spark, scratch, 2)
    assert {(r.weight, r.trade, r.within_limits) for r in rebalance_plan(spark, scratch).collect()} == {(None, None, None)}
