"""Price series operators: returns, calendars, momenta, sequences, annual figures.

All series windows are partitioned by ticker and ordered by date.  After
cleaning a ticker has at most one bar per day, so a window partition is
bounded by the number of trading days, never by the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.session import materialize

TRADING_DAYS = 252
MOMENTUM_WINDOWS = (10, 20, 30)
SEQUENCE_STEPS = 10


def by_ticker(order: str = "trade_date") -> Window:
    return Window.partitionBy("ticker").orderBy(order)


def in_range(bars: DataFrame, start: str | None, end: str | None, date_col: str = "trade_date") -> DataFrame:
    """``start <= date < end``; pushed down to the Parquet scan."""
    out = bars
    if start is not None:
        out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col(date_col) < F.lit(end).cast("date"))
    return out


def simple_return(price: Column, previous: Column) -> Column:
    """``p / previous - 1``; null when either is null or the previous price is 0."""
    return F.try_divide(price, previous) - F.lit(1.0)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return of each bar over the ticker's previous bar.

    A missing adjusted close is replaced by the last earlier one, so a gap
    gives a zero return and the next price carries the whole move.
    """
    w = by_ticker()
    filled = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_fill = bars.select("ticker", "trade_date", filled.alias("adj_close"))
    return with_fill.withColumn("ret", simple_return(F.col("adj_close"), F.lag("adj_close").over(w)))


def momentum_windows(returns: DataFrame, windows: Sequence[int] = MOMENTUM_WINDOWS) -> DataFrame:
    """Mean of the last n returns (current bar included), null unless all n exist.

    Bars are counted, not calendar days.  All windows share one sort.
    """
    w = by_ticker()
    cols = []
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        cols.append(F.when(F.count("ret").over(frame) == n, F.avg("ret").over(frame)).alias(f"mom_{n}"))
    return returns.select("ticker", "trade_date", "adj_close", "ret", *cols)


def standardize(df: DataFrame, cols: Sequence[str], out: Sequence[str] | None = None) -> DataFrame:
    """Z-score each column over all rows with the population deviation (0 for a
    constant column).  The moments are one broadcast row, not a global window."""
    out = list(out or cols)
    moments = df.agg(
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"_s_{i}") for i, c in enumerate(cols)],
    )
    joined = df.crossJoin(F.broadcast(moments))
    for i, (c, o) in enumerate(zip(cols, out)):
        joined = joined.withColumn(
            o,
            F.when(F.col(f"_s_{i}") == 0, F.lit(0.0)).otherwise(
                (F.col(c) - F.col(f"_m_{i}")) / F.col(f"_s_{i}")
            ),
        )
    return joined.drop(*[f"_m_{i}" for i in range(len(cols))], *[f"_s_{i}" for i in range(len(cols))])


def complete_momentum_rows(windows: DataFrame, momenta: Sequence[str] = ("mom_10", "mom_20", "mom_30")) -> DataFrame:
    cond = F.col("adj_close").isNotNull() & F.col("ret").isNotNull()
    for m in momenta:
        cond = cond & F.col(m).isNotNull()
    return windows.where(cond)


def momentum_features(windows: DataFrame) -> DataFrame:
    """Complete rows with standardized momenta and the up-day label (flat is 0)."""
    kept = complete_momentum_rows(windows)
    z = standardize(kept, ["mom_10", "mom_20", "mom_30"])
    return z.select(
        "ticker", "trade_date", "ret", "mom_10", "mom_20", "mom_30",
        F.when(F.col("ret") > 0, 1).otherwise(0).cast("int").alias("label"),
    )


def direction_sequences(features: DataFrame, steps: int = SEQUENCE_STEPS,
                        cols: Sequence[str] = ("mom_10", "mom_20", "mom_30")) -> DataFrame:
    """The previous ``steps`` feature rows of each row (oldest first) with its label."""
    frame = by_ticker().rowsBetween(-steps, -1)
    seq = F.collect_list(F.array(*[F.col(c) for c in cols])).over(frame)
    return (
        features.select("ticker", "trade_date", seq.alias("features"), "label")
        .where(F.size("features") == steps)
    )


def calendar_returns(bars: DataFrame) -> DataFrame:
    """Align every ticker of ``bars`` on the union of their dates and take returns.

    The calendar is every date on which any ticker of ``bars`` has a bar.
    Each ticker gets a row per calendar date from its first bar on, its
    last known adjusted close carried over gaps (``filled``), and the return
    over its previous calendar row.  Rows are built per ticker from a day
    sequence joined to the calendar (an equi-join on date), so no cross
    product is formed.  The calendar, the tickers' first days and the prices
    all come from one stored copy of the three columns, so ``bars`` is read
    and cleaned once.
    """
    bars = materialize(bars.select("ticker", "trade_date", "adj_close"), "price-window")
    calendar = bars.select("trade_date").distinct()
    last_day = bars.agg(F.max("trade_date").alias("_last"))
    spans = bars.groupBy("ticker").agg(F.min("trade_date").alias("_first")).crossJoin(F.broadcast(last_day))
    grid = spans.select("ticker", F.explode(F.sequence("_first", "_last")).alias("trade_date"))
    # The calendar holds one row per trading day of the range: its size is
    # bounded by the length of the range, whatever the number of tickers.
    grid = grid.join(F.broadcast(calendar), "trade_date")
    priced = grid.join(
        bars.select("ticker", "trade_date", F.col("adj_close").alias("_px"), F.lit(True).alias("has_bar")),
        ["ticker", "trade_date"],
        "left",
    )
    w = by_ticker()
    carried = F.last("_px", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    aligned = priced.select(
        "ticker", "trade_date", carried.alias("adj_close"), F.col("_px").isNull().alias("filled"),
        F.coalesce("has_bar", F.lit(False)).alias("has_bar"),
    )
    return aligned.withColumn("ret", simple_return(F.col("adj_close"), F.lag("adj_close").over(w)))


def shared_dates(returns: DataFrame, n_tickers: Column | int) -> DataFrame:
    """Dates on which every one of ``n_tickers`` tickers has a return."""
    counts = returns.groupBy("trade_date").agg(F.count("ret").alias("_n"))
    n = F.lit(n_tickers) if isinstance(n_tickers, int) else n_tickers
    return counts.where(F.col("_n") == n).select("trade_date")


def annual_performance(returns: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Annualized arithmetic mean return and sample volatility per ticker."""
    return returns.groupBy("ticker").agg(
        (F.avg("ret") * periods).alias("annual_return"),
        (F.stddev_samp("ret") * math.sqrt(periods)).alias("annual_volatility"),
        F.count("ret").alias("n_returns"),
    )
