"""Hand-computed cases for the operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundspark.functions.dates import parse_compact_date
from fundspark.functions.text import fixed2, normalize_ticker
from fundspark.operators import cleaning, metrics, segments, splits, timeseries as ts
from fundspark.operators.decay import decayed_fund_metrics
from fundspark.operators.ranking import ordered_position, rank_within
from fundspark.operators.stats import exact_quantile

D = dt.date


def test_normalize_ticker_strips_unicode_space_and_is_idempotent(spark):
    df = spark.createDataFrame([(" spy\t",), ("　qqq",), (None,), ("AbC ",)], "t string")
    once = df.select(normalize_ticker("t").alias("t"))
    twice = once.select(normalize_ticker("t").alias("t"))
    assert [r.t for r in once.collect()] == ["SPY", "QQQ", None, "ABC"]
    assert once.collect() == twice.collect()


def test_compact_dates_are_strict(spark):
    rows = [("20230714",), ("2023-07-14",), ("",), ("20230230",), ("2023O714",), ("NaT",), (None,)]
    got = [r.d for r in spark.createDataFrame(rows, "s string").select(parse_compact_date("s").alias("d")).collect()]
    assert got == [D(2023, 7, 14), None, None, None, None, None, None]


def test_decayed_mean_and_null_rule(spark):
    rows = [
        ("A", "20230101", 10.0, 1.0), ("A", "20230411", 20.0, 1.0),  # ages 100 and 0
        ("B", "20230411", 5.0, None), ("B", "20230410", 7.0, 2.0),
    ]
    raw = spark.createDataFrame(rows, "ticker string, as_of string, ret_1y double, sharpe_z double")
    for c in ["ret_1m", "ret_3m", "vol_z", "drawdown_z", "corr_z", "tracking_z"]:
        raw = raw.withColumn(c, F.lit(0.0))
    clean = cleaning.clean_fund_scores(raw).clean
    got = {r.ticker: r for r in decayed_fund_metrics(clean).collect()}
    assert got["A"].ret_1y == pytest.approx(17.310586, abs=1e-6)
    assert got["B"].sharpe_z is None and got["B"].ret_1y is not None
    assert got["A"].n_rows == 2


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = exact_quantile(df, "v", 0.8).first()
    assert r.quantile == pytest.approx(3.4) and r.n == 4


def test_exact_quantile_with_weights_equals_expanded(spark):
    vals = [(float(v), w) for v, w in [(5, 3), (1, 1), (9, 2), (3, 4)]]
    weighted = exact_quantile(spark.createDataFrame(vals, "v double, w long"), "v", 0.8, weight="w").first()
    expanded = [(v,) for v, w in vals for _ in range(w)]
    plain = exact_quantile(spark.createDataFrame(expanded, "v double"), "v", 0.8).first()
    assert weighted.quantile == plain.quantile and weighted.n == 10


def test_quantile_of_empty_is_null(spark):
    r = exact_quantile(spark.createDataFrame([], "v double"), "v", 0.8).first()
    assert r.quantile is None and r.n == 0


def test_ordered_position_matches_sorting(spark):
    rows = [(i % 3, (i * 7919) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(7)
    got = rank_within(df, [F.col("v").desc(), F.col("id").asc()], ["g"]).collect()
    expected = {}
    for g in range(3):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert {r.id: r["rank"] for r in got} == expected


def test_risk_return_score(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 10.0)], "sharpe_z double, vol_z double, drawdown_z double, ret_1y double")
    assert df.select(segments.risk_return_score(df).alias("s")).first().s == pytest.approx(5.7)


def test_zero_market_cap_gives_null_ratio_and_no_growth(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None)], "r double, c double")
    got = df.select(segments.return_per_cap(F.col("r"), F.col("c")).alias("x")).collect()
    assert [r.x for r in got] == [None, None]


def test_unknown_preference_is_an_error():
    with pytest.raises(ValueError):
        segments.preference_segment("balanced")


def _bars(spark, series):
    rows = []
    for ticker, prices in series.items():
        for i, p in enumerate(prices):
            if p == "gap":
                continue
            rows.append((ticker, D(2023, 1, 2) + dt.timedelta(days=i), p))
    return spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double")


def test_daily_returns_fill_and_zero(spark):
    bars = _bars(spark, {"A": [10.0, None, 12.0, 0.0, 5.0], "B": [1.0, 2.0]})
    got = ts.daily_returns(bars).orderBy("ticker", "trade_date").collect()
    a = [r.ret for r in got if r.ticker == "A"]
    assert a[0] is None and a[1] == 0 and a[2] == pytest.approx(0.2) and a[3] == pytest.approx(-1) and a[4] is None
    assert [r.ret for r in got if r.ticker == "B"][0] is None


def test_panel_returns_keep_shared_dates(spark):
    bars = _bars(spark, {"A": [10.0, 11.0, "gap", 12.0, 13.0], "B": ["gap", 20.0, 21.0, 22.0, 23.0]})
    aligned = ts.calendar_returns(bars)
    kept = ts.shared_dates(aligned, 2)
    panel = aligned.join(kept, "trade_date").orderBy("trade_date", "ticker").collect()
    a = [r.ret for r in panel if r.ticker == "A"]
    b = [r.ret for r in panel if r.ticker == "B"]
    assert a == pytest.approx([0.0, 0.090909, 0.083333], abs=1e-6)
    assert b == pytest.approx([0.05, 0.047619, 0.045455], abs=1e-6)


def test_momentum_windows_need_full_windows(spark):
    rows = [("A", D(2023, 1, 1) + dt.timedelta(days=i), None, r) for i, r in enumerate([None, 1.0, 2.0, 3.0, None, 4.0])]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double, ret double")
    got = [r.mom_2 for r in ts.momentum_windows(df, (2,)).orderBy("trade_date").collect()]
    assert got == [None, None, 1.5, 2.5, None, None]


def test_sequences_do_not_cross_tickers(spark):
    rows = [(t, D(2023, 1, 1) + dt.timedelta(days=i), float(f), f, f, lab)
            for t in ("A", "B") for i, (f, lab) in enumerate(zip([1, 2, 3, 4], [0, 0, 1, 0]))]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, mom_10 double, mom_20 long, mom_30 long, label int")
    df = df.withColumn("mom_20", F.col("mom_20").cast("double")).withColumn("mom_30", F.col("mom_30").cast("double"))
    got = ts.direction_sequences(df, steps=2).where("ticker = 'A'").orderBy("trade_date").collect()
    assert [([x[0] for x in r.features], r.label) for r in got] == [([1.0, 2.0], 1), ([2.0, 3.0], 0)]
    assert ts.direction_sequences(df, steps=2).count() == 4


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    got = [r.x for r in ts.standardize(df, ["x"]).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r.x for r in ts.standardize(const, ["x"]).collect()] == [0.0, 0.0]


def test_annual_performance_example(spark):
    bars = _bars(spark, {"X": [100.0, 110.0, 99.0, 108.9], "Y": [50.0, 50.0, 55.0, 55.0]})
    got = {r.ticker: r for r in ts.annual_performance(ts.daily_returns(bars)).collect()}
    assert got["X"].annual_return == pytest.approx(8.4) and got["Y"].annual_return == pytest.approx(8.4)
    assert got["X"].annual_volatility == pytest.approx(1.833030, abs=1e-6)
    assert got["Y"].annual_volatility == pytest.approx(0.916515, abs=1e-6)


def _prices_raw(spark, series):
    bars = _bars(spark, series)
    return bars.select(
        "ticker", "trade_date", F.col("adj_close").alias("open"), F.col("adj_close").alias("high"),
        F.col("adj_close").alias("low"), F.col("adj_close").alias("close"), "adj_close",
        F.lit(1).cast("long").alias("volume"), F.lit("2023-06-01 00:00:00").cast("timestamp").alias("loaded_at"),
    )


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 1.0), (None, 1.0)], "actual double, predicted double")
    r = metrics.regression_metrics(df).first()
    assert (r.n_rows, r.mae, r.mse, r.rmse) == pytest.approx((3, 0.833333, 1.416667, 1.190238), abs=1e-6)


def test_binary_metrics_and_confusion(spark):
    df = spark.createDataFrame(list(zip([1, 1, 1, 0, 0], [1, 1, 0, 1, 0])), "actual int, predicted int")
    r = metrics.binary_metrics(df).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (2, 1, 1, 1)
    assert r.accuracy == pytest.approx(0.6) and r.f1 == pytest.approx(0.666667, abs=1e-6)
    cells = {(c.actual, c.predicted): c.n_rows for c in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    zeros = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    z = metrics.binary_metrics(zeros).first()
    assert z.accuracy == 1.0 and z.f1 == 1.0


def test_classification_report_rows(spark):
    df = spark.createDataFrame(list(zip([1, 1, 1, 0, 0], [1, 1, 0, 1, 0])), "actual int, predicted int")
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == pytest.approx(2 / 3)
    assert rep["0"].precision == pytest.approx(0.5) and rep["0"].support == 2
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None
    assert rep["weighted avg"].recall == pytest.approx(0.6)


def test_probability_metrics_example(spark):
    df = spark.createDataFrame([(1, 0.8), (0, 0.4)], "label int, probability double")
    r = metrics.probability_metrics(df).first()
    assert r.log_loss == pytest.approx(0.366985, abs=1e-6) and r.accuracy == 1.0


def test_holdout_split_is_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "div_id")
    a = splits.holdout_split(df, ["div_id"], 0.3).collect()
    b = splits.holdout_split(df.repartition(13), ["div_id"], 0.3).collect()
    assert {r.div_id: r.is_test for r in a} == {r.div_id: r.is_test for r in b}
    share = sum(r.is_test for r in a) / len(a)
    assert abs(share - 0.3) < 3 / math.sqrt(len(a)) + 0.01


def test_stratified_folds_sizes(spark):
    rows = [(i, i % 3 == 0) for i in range(103)]
    df = spark.createDataFrame(rows, "div_id long, label boolean").withColumn("label", F.col("label").cast("int"))
    folded = splits.stratified_folds(df, "label", ["div_id"], 5).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in folded if r.label == lab and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        by_id = sorted((r.div_id, r.fold) for r in folded if r.label == lab)
        assert [f for _, f in by_id] == sorted(f for _, f in by_id)


def test_fixed_two_decimals(spark):
    df = spark.createDataFrame([(0.125,), (3.0,), (None,), (-1.005,)], "x double")
    assert [r.s for r in df.select(fixed2("x").alias("s")).collect()] == ["0.13", "3.00", None, "-1.01"]


def test_latest_bar_wins(spark):
    rows = [
        ("A", D(2023, 1, 2), 1.0, "2023-01-02 10:00:00"), ("A", D(2023, 1, 2), 2.0, "2023-01-05 10:00:00"),
        ("a ", D(2023, 1, 2), 3.0, "2023-01-03 10:00:00"), ("A", D(2023, 1, 3), None, "2023-01-04 00:00:00"),
        ("A", D(2023, 1, 3), 5.0, "2023-01-04 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double, loaded_at string")
    raw = raw.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    for c in ["open", "high", "low", "close"]:
        raw = raw.withColumn(c, F.lit(1.0))
    raw = raw.withColumn("volume", F.lit(1).cast("long"))
    got = {r.trade_date: r.adj_close for r in cleaning.clean_prices(raw).collect()}
    assert got == {D(2023, 1, 2): 2.0, D(2023, 1, 3): 5.0}


def test_payment_loaded_twice_keeps_smallest_id(spark):
    rows = [(7, " f1", 10.0, "20230101", "q"), (3, "F1", 10.0, "20230101", "Q"), (9, "F1", None, "20230101", None),
            (11, "F1", None, "20230101", None), (12, "F1", 1.0, "2023-01-01", "Q")]
    raw = spark.createDataFrame(rows, "div_id long, ticker string, amount double, ex_date string, pay_freq string")
    c = cleaning.clean_dividends(raw)
    assert sorted(r.div_id for r in c.clean.collect()) == [3, 9]
    assert [r.div_id for r in c.quarantine.collect()] == [12]


def test_positions_survive_reuse_across_branches(spark):
    # Enough rows and partitions for adaptive execution to coalesce shuffles.
    df = spark.range(0, 60000, numPartitions=16).select(
        (F.col("id") % 3).cast("int").alias("label"), ((F.col("id") * 7919) % 60013).alias("div_id"))
    folded = splits.stratified_folds(df, "label", ["div_id"], 5).persist()
    parts = [folded.where(F.col("fold") == k) for k in range(5)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sizes = {(r.label, r.fold): r["count"] for r in union.groupBy("label", "fold").count().collect()}
    assert sum(sizes.values()) == 60000
    for lab in range(3):
        assert sorted(sizes[(lab, k)] for k in range(5)) == [4000] * 5
    folded.unpersist()


def test_covariance_is_spread_over_blocks(spark, sf0001, monkeypatch):
    from fundspark.plans import prices as plans

    def figures():
        found = plans.return_covariance(spark, sf0001)
        assert not any(op in found._jdf.queryExecution().executedPlan().toString() for op in ("NestedLoop", "CartesianProduct"))
        rows = {(r.ticker_a, r.ticker_b): r.covariance for r in found.collect()}
        assert len(rows) == found.count()
        return rows

    one = figures()
    monkeypatch.setattr(plans, "BLOCK_TICKERS", 3)
    assert figures() == pytest.approx(one)
