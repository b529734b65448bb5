"""Typed, normalized, repeat-free versions of the raw fund tables.

Every job reads these rather than the raw tables.  Each cleaner is one
narrow projection plus at most one aggregation, so Catalyst keeps the scan
pruned and the aggregation combines map-side (a table whose repeats pile up
on one key shrinks before the shuffle).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions.dates import parse_compact_date
from fundspark.functions.text import normalize_ticker

SCORE_METRICS = ["ret_1m", "ret_3m", "ret_1y", "sharpe_z", "vol_z", "drawdown_z", "corr_z", "tracking_z"]


class Cleaned(NamedTuple):
    """Clean rows and the raw rows set aside because they could not be typed."""

    clean: DataFrame
    quarantine: DataFrame


def nan_to_null(c: str) -> Column:
    """NaN is a missing value; Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def clean_fund_scores(raw: DataFrame) -> Cleaned:
    """Normalize tickers, parse ``as_of``, NaN to null, exact repeats once.

    Restatements (same fund and day, other values) are all kept.  Rows whose
    ``as_of`` is not a valid YYYYMMDD date go to quarantine, raw and distinct.
    """
    parsed = raw.withColumn("_as_of", parse_compact_date("as_of"))
    clean = (
        parsed.where(F.col("_as_of").isNotNull())
        .select(
            normalize_ticker("ticker").alias("ticker"),
            F.col("_as_of").alias("as_of"),
            *[nan_to_null(c) for c in SCORE_METRICS],
        )
        .distinct()
    )
    quarantine = parsed.where(F.col("_as_of").isNull()).drop("_as_of").distinct()
    return Cleaned(clean, quarantine)


DIVIDEND_COLUMNS = ["div_id", "ticker", "amount", "ex_date", "pay_freq"]


def typed_dividends(raw: DataFrame) -> Cleaned:
    """Normalize tickers and frequency codes and parse ``ex_date``; no dedup."""
    parsed = raw.withColumn("_ex_date", parse_compact_date("ex_date"))
    typed = parsed.where(F.col("_ex_date").isNotNull()).select(
        "div_id",
        normalize_ticker("ticker").alias("ticker"),
        "amount",
        F.col("_ex_date").alias("ex_date"),
        F.upper("pay_freq").alias("pay_freq"),
    )
    quarantine = parsed.where(F.col("_ex_date").isNull()).drop("_ex_date")
    return Cleaned(typed, quarantine)


def dedupe_payments(typed: DataFrame) -> DataFrame:
    """A payment loaded twice keeps its smallest ``div_id``.

    Repeats share the normalized ticker, ex-date, amount and frequency (nulls
    equal to nulls, as in GROUP BY).  The group-by combines map-side, so a
    payment repeated many times costs one row per task before the shuffle.
    """
    return (
        typed.groupBy("ticker", "ex_date", "amount", "pay_freq")
        .agg(F.min("div_id").alias("div_id"))
        .select(*DIVIDEND_COLUMNS)
    )


def clean_dividends(raw: DataFrame) -> Cleaned:
    """Typed dividends with one row per real payment; bad ex-dates quarantined."""
    typed = typed_dividends(raw)
    return Cleaned(dedupe_payments(typed.clean), typed.quarantine)


def clean_securities(raw: DataFrame) -> DataFrame:
    """Normalized security master; repeats and alike spellings collapse.

    A ticker that still has different rows keeps all of them.
    """
    return raw.select(
        normalize_ticker("ticker").alias("ticker"), "market_cap", "sector", "industry"
    ).distinct()


PRICE_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (ticker, trade_date): the latest ``loaded_at`` wins.

    Between different rows loaded at the same instant the greatest
    ``adj_close`` wins, nulls lowest; exact repeats collapse.  Written as a
    max over a struct so that it aggregates map-side instead of sorting every
    load of a day into one window.
    """
    winner = F.max(
        F.struct(
            F.col("loaded_at"),
            F.col("adj_close").isNotNull().alias("_has_adj"),
            F.col("adj_close").alias("_adj_key"),
            *[F.col(c) for c in PRICE_VALUES],
        )
    ).alias("w")
    return bars.groupBy("ticker", "trade_date").agg(winner).select(
        "ticker", "trade_date", *[F.col(f"w.{c}").alias(c) for c in PRICE_VALUES], F.col("w.loaded_at").alias("loaded_at")
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Merge every price load into one current bar per ticker and day."""
    normalized = raw.withColumn("ticker", normalize_ticker("ticker"))
    return latest_bars(normalized)


def clean_holdings(raw: DataFrame) -> DataFrame:
    """One position per (portfolio, ticker).

    Exact repeated lots (double loads) count once; the remaining lots are
    summed.  ``value`` is null when every lot value is null; zero is kept.

    Every shuffle follows a map-side reduction: repeated lots collapse in
    each task before the dedup shuffle (by portfolio, ticker and value), and
    each task sums its lots per position before the shuffle by position, so
    a portfolio, position or copied lot holding a third of all rows is never
    sent whole to one task.  The positions, one row per held ticker, are
    then hash-partitioned by portfolio, so a portfolio's rows lie together.
    """
    lots = raw.select("portfolio_id", normalize_ticker("ticker").alias("ticker"), "value").distinct()
    positions = lots.groupBy("portfolio_id", "ticker").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).cast("int").alias("n_lots")
    )
    return positions.repartition("portfolio_id")
