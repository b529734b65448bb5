"""Properties that must hold on real tables: identities, symmetry, independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fundspark.operators import timeseries as ts
from fundspark.plans import prices
from fundspark.plans.base import FundTables


def test_covariance_is_symmetric(spark, sf001):
    cov = {(r.ticker_a, r.ticker_b): r.covariance for r in prices.return_covariance(spark, sf001).collect()}
    assert cov
    for (a, b), v in cov.items():
        w = cov[(b, a)]
        assert (v is None and w is None) or v == pytest.approx(w, rel=1e-12, abs=1e-15)


def test_one_ticker_never_affects_another(spark, sf001):
    clean = FundTables(spark, sf001).prices
    together = ts.momentum_windows(ts.daily_returns(clean))
    tickers = [r.ticker for r in clean.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
    alone = ts.momentum_windows(ts.daily_returns(clean.where(F.col("ticker") == tickers[0])))
    a = sorted(together.where(F.col("ticker") == tickers[0]).collect())
    b = sorted(alone.collect())
    assert a == b and len(a) > 30


def test_approximate_growth_quantile_rank_error(spark, sf001):
    from fundspark.operators import segments as seg
    from fundspark.plans import funds

    approx = funds.approx_growth_threshold(spark, sf001).first()
    t = FundTables(spark, sf001)
    rows = seg.training_rows(t.dividends, t.decayed).join(t.securities.select("ticker", "market_cap"), "ticker")
    ratios = [r.x for r in rows.select(seg.return_per_cap(F.col("ret_1y"), F.col("market_cap")).alias("x")).collect()
              if r.x is not None]
    n = len(ratios)
    assert approx.n_rows == n
    below = sum(1 for x in ratios if x < approx.growth_threshold_approx)
    at_or_below = sum(1 for x in ratios if x <= approx.growth_threshold_approx)
    # Some rank of the value lies within 0.1% of n of the 0.8 quantile's rank.
    assert below - 0.001 * n - 1 <= 0.8 * n <= at_or_below + 0.001 * n + 1


def test_holdout_share_on_labelled_rows(spark, sf001):
    from fundspark.plans import evaluation

    split = evaluation.holdout_split(spark, sf001).collect()
    n = len(split)
    share = sum(r.is_test for r in split) / n
    assert abs(share - 0.3) <= 3 / math.sqrt(n) + 0.01
    grouped = evaluation.holdout_split(spark, sf001, group="ticker").collect()
    by_ticker: dict[str, set] = {}
    for r in grouped:
        by_ticker.setdefault(r.ticker, set()).add(r.is_test)
    assert all(len(v) == 1 for v in by_ticker.values())
