"""Old data, jobs that share an application, untrained models and text keys; all rows are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fundspark import session
from fundspark.operators import metrics
from fundspark.operators.decay import decayed_fund_metrics
from fundspark.plans import ingest, segment_model
from fundspark.streaming import jobs


@pytest.mark.parametrize("rate", [0.01, 0.1])
def test_fund_with_only_old_snapshots_keeps_its_means(spark, rate):
    rows = [("OLD", "2012-01-02", 1.0), ("OLD", "2012-01-12", 3.0), ("NEW", "2024-01-02", 5.0)]
    scores = spark.createDataFrame(rows, "ticker string, as_of string, ret_1y double").select(
        "ticker", F.to_date("as_of").alias("as_of"), "ret_1y", *[F.col("ret_1y").alias(m) for m in ("sharpe_z", "vol_z", "drawdown_z")])
    old = math.exp(-rate * 10)
    got = {r.ticker: r for r in decayed_fund_metrics(scores, rate).collect()}
    assert got["OLD"].ret_1y == pytest.approx((old + 3) / (old + 1)) and got["OLD"].vol_z == got["OLD"].ret_1y
    assert got["NEW"].ret_1y == 5.0


@pytest.mark.parametrize("rate", [0.01, 0.1])
def test_streamed_means_do_not_overflow(spark, scratch, rate):
    names = "ticker string, as_of string, ret_1m double, ret_3m double, ret_1y double, sharpe_z double, vol_z double, drawdown_z double, corr_z double, tracking_z double"
    rows = [("OLD", "20120102", *[1.0] * 8), ("OLD", "20120112", *[3.0] * 8), ("NEW", "20240102", *[5.0] * 8)]
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/loads/fund_scores.parquet")
    for query in jobs.start_decayed_stream(spark, f"{scratch}/loads/fund_scores.parquet", f"{scratch}/out", "*.parquet", rate=rate):
        query.awaitTermination()
    old = math.exp(-rate * 10)
    got = {r.ticker: r.ret_1y for r in spark.read.parquet(f"{scratch}/out/decayed").collect()}
    assert got == pytest.approx({"OLD": (old + 3) / (old + 1), "NEW": 5.0})


def test_jobs_release_only_their_own_tables(spark):
    with session.job_tables(spark):
        outer = session.materialize(spark.range(3))
        with session.job_tables(spark):
            session.materialize(spark.range(5)).count()
        assert outer.count() == 3
    assert not any(os.path.exists(f.removeprefix("file://")) for f in outer.inputFiles())


def test_no_score_over_no_rows(spark):
    none = spark.createDataFrame([], "actual int, predicted int")
    assert metrics.binary_metrics(none).first().accuracy is None


def test_extracts_with_other_headers_give_the_same_tables(spark, scratch):
    heads = {"s": "AS_OF,Etf_Tck_Cd,ret_1M,RET_3m,ret_1y,sharpe_z,vol_z,drawdown_z,corr_z,tracking_z\n20240102, a1 ,1,2,3,4,5,6,7,8\nbad,a1,1,2,3,4,5,6,7,8\n",
             "d": "div_id,ETF_TCK_CD,Amount,EX_DATE,pay_freq\n1,A1,10,20240103,M\n2,b2,,20240104,\n",
             "m": "TCK_IEM_CD,Market_Cap,Sector,industry\nA1,100,국내주식,은행\nA1,100,채권,\n"}
    for name, text in heads.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="cp949" if name == "m" else "utf-8") as f:
            f.write(text)
    found = ingest.ingest_csv_extracts(spark, *[f"{scratch}/{n}.csv" for n in "sdm"], f"{scratch}/out")
    got = {r.ticker: r for r in found.collect()}
    assert (got["A1"].n_snapshots, got["A1"].n_payments, got["A1"].n_listings, got["A1"].sectors) == (1, 1, 2, ["국내주식", "채권"])
    assert (got["B2"].n_payments, str(got["B2"].last_ex_date), got["B2"].sectors) == (1, "2024-01-04", [])
    assert spark.read.parquet(f"{scratch}/out/fund_scores_quarantine").count() == 1
