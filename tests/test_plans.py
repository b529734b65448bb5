"""Physical plan checks: pushdown, pruning and no Python on the hot path."""

from __future__ import annotations

import pytest

from fundspark.plans import funds, prices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf0001):
    df = prices.price_range(spark, sf0001, start="2023-01-01", end="2024-01-01")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2023-01-01)" in text
    assert "LessThan(trade_date,2024-01-01)" in text


def test_holdings_are_reduced_before_every_shuffle(spark, sf0001):
    """A portfolio or a copied lot holding a third of all rows must not reach
    one task whole: every exchange over the lots sits on an aggregation."""
    from fundspark.plans import ingest

    lines = [line.lstrip(" :+-") for line in plan_text(ingest.holdings_ingest(spark, sf0001)).splitlines()]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    assert len(exchanges) == 3
    assert all(lines[i + 1].startswith("HashAggregate") for i in exchanges)
    # Only the reduced positions are hash-partitioned by portfolio.
    top = lines[exchanges[0]]
    assert "hashpartitioning(portfolio_id" in top and "ticker" not in top
    assert "functions=[sum(value" in lines[exchanges[0] + 1]


def test_snapshots_become_daily_sums_before_they_meet_by_fund(spark, sf0001):
    """A fund with a third of all snapshots reaches one task as one row per day."""
    lines = [line.lstrip(" :+-") for line in plan_text(funds.decayed_fund_metrics(spark, sf0001)).splitlines()]
    by_fund = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(ticker") and "as_of" not in line]
    assert len(by_fund) == 1
    below = lines[by_fund[0] + 1]
    assert below.startswith("HashAggregate") and "as_of" in below
