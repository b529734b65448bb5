"""Frame utilities and the CSV readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundspark.operators import frames
from fundspark.sources.files import read_csv, write_result


def test_lowercase_and_conform_accept_either_code_name(spark):
    # Made-up extract whose fund code column carries another name.
    df = spark.createDataFrame([(" a1 ", 1.0, 2.0)], "ETF_IEM_CD string, YR1_TOT_PFT_RT double, extra double")
    low = frames.lowercase_columns(df)
    assert low.columns == ["etf_iem_cd", "yr1_tot_pft_rt", "extra"]
    conformed = frames.conform_columns(low, {"ticker": ["etf_tck_cd", "etf_iem_cd"], "ret_1y": "yr1_tot_pft_rt"})
    assert conformed.columns == ["ticker", "ret_1y"] and conformed.first().ret_1y == 1.0
    with pytest.raises(ValueError):
        frames.conform_columns(low, {"ticker": ["etf_tck_cd"]})


def test_drop_incomplete_and_final_score(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0), (float("nan"), 1.0)], "a double, b double")
    assert frames.drop_incomplete(df).count() == 1
    assert frames.drop_incomplete(df, ["a"]).count() == 2
    got = [r.s for r in df.select(frames.final_score("a", "b").alias("s")).collect()]
    assert got[0] == 1.0 and got[1] == 3.0


def test_stack_series_and_preview(spark):
    a = spark.createDataFrame([(1, 10.0)], "d int, adj_close double")
    b = spark.createDataFrame([(1, 20.0), (2, 21.0)], "d int, adj_close double")
    stacked = frames.stack_series({"AAA": a, "BBB": b})
    assert stacked.count() == 3 and set(r.ticker for r in stacked.collect()) == {"AAA", "BBB"}
    top = frames.preview(stacked, [F.desc("adj_close")], 2).collect()
    assert [r.adj_close for r in top] == [21.0, 20.0]


def test_csv_round_trip_with_schema(spark, scratch):
    df = spark.createDataFrame([("F1", 1.5), ("F2", None)], "Ticker string, Amount double")
    write_result(df.coalesce(1), f"{scratch}/x", fmt="csv")
    back = read_csv(spark, f"{scratch}/x", schema="ticker string, amount double")
    assert sorted(back.collect(), key=lambda r: r.ticker) == [("F1", 1.5), ("F2", None)]


def test_command_line_run_writes_result_and_removes_stored_tables(spark, sf0001, scratch, monkeypatch):
    import os

    from fundspark import __main__ as cli
    from fundspark import session
    from fundspark.plans import funds

    released, release = [], session.release_stored_tables
    monkeypatch.setattr(session, "release_stored_tables", lambda s: released.extend(release(s)))
    out = os.path.join(scratch, "recommendations")
    cli.main(["plans.funds:fund_recommendations", sf0001, out])
    # The per-fund table was stored on the way and is gone after the write.
    assert released and all(not os.path.exists(p.removeprefix("file:")) for p in released)
    written = spark.read.parquet(out)
    expected = funds.fund_recommendations(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_release_removes_only_stored_tables(spark, scratch):
    import os

    from fundspark import session

    keep = os.path.join(scratch, "result")
    spark.range(3).write.parquet(keep)
    stored = session.materialize(spark.range(5), "probe")
    assert stored.count() == 5
    removed = session.release_stored_tables(spark)
    assert len(removed) >= 1 and all("stored-" in p for p in removed)
    assert all(not os.path.exists(p.removeprefix("file:")) for p in removed)
    assert spark.read.parquet(keep).count() == 3
