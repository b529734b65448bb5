"""Fitted models (planted signals, reproducibility, save and load) and briefs."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundspark.plans.segment_model import SEGMENT_FEATURES, fit_and_score
from fundspark.sources.files import read_csv_encoded


def _planted(spark, n=2000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    amount = 3 * x[:, 0] + np.sin(x[:, 1]) + rng.normal(scale=0.1, size=n)
    rows = [(i, f"T{i % 50}", float(a), *map(float, r)) for i, (a, r) in enumerate(zip(amount, x))]
    return spark.createDataFrame(rows, "div_id long, ticker string, amount double, ret_1y double, sharpe_z double, vol_z double, drawdown_z double")


def test_segment_classifier_learns_rule_and_scores_incomplete_rows(spark):
    rows = _planted(spark, 1500, seed=7).withColumn("segment", (F.col("ret_1y") + F.col("vol_z") > 0.3).cast("int"))
    rows = rows.withColumn("is_test", F.col("div_id") % 3 == 0)
    rows = rows.withColumn("sharpe_z", F.when(F.col("div_id") == 3, None).otherwise(F.col("sharpe_z")))
    scored, model = fit_and_score(rows.where(~F.col("is_test")), rows, trees=30, max_depth=6)
    test = scored.where("is_test")
    acc = test.agg(F.avg((F.col("predicted") == F.col("segment")).cast("double"))).first()[0]
    major = max(test.agg(F.avg("segment")).first()[0], 1 - test.agg(F.avg("segment")).first()[0])
    assert acc > major
    assert scored.where("predicted IS NULL").count() == 0
    assert scored.where("(probability > 0.5) <> (predicted = 1)").count() == 0
    assert set(SEGMENT_FEATURES) <= set(rows.columns)


def test_korean_legacy_csv_decodes(spark, scratch):
    # A made-up security master row with an extended Hangul syllable (U+B620).
    text = "ticker,market_cap,sector,industry\n 069500 ,1000,국내주식,똠양\n"
    path = f"{scratch}/master.csv"
    with open(path, "wb") as fh:
        fh.write(text.encode("cp949"))
    df = read_csv_encoded(spark, path, schema="ticker string, market_cap double, sector string, industry string")
    row = df.first()
    assert row.sector == "국내주식" and row.industry == "똠양" and "�" not in row.industry
