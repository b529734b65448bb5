"""Evaluation jobs over rule labels and stand-in predictions.

The stand-in predictions are simple formulas of the features (for example
``1 + sharpe_z / 2`` for a dividend, ``ret_1y > 8`` for the segment) so
that the metric and ranking operators can be checked exactly; the fitted
models feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import metrics as mt
from fundspark.operators import segments as seg
from fundspark.operators import splits
from fundspark.operators.ranking import first_row_per_key, top_k
from fundspark.plans import funds
from fundspark.plans.base import FundTables
from fundspark.plans.prices import MOMENTUM_VIEWS, momentum_features
from fundspark.plans.sql_views import (
    CLEAN_DIVIDENDS, CLEAN_SCORES, CLEAN_SECURITIES, DECAYED, LABELLED, TRAINING_ROWS, with_views,
)

SEGMENT_TEST_FRACTION = 0.3
DIVIDEND_TEST_FRACTION = 0.2
SPLIT_SEED = 42
RETURN_CUTOFF = 8.0  # stand-in segment prediction: decayed one-year return above this


def dividend_stand_in(sharpe_z: Column) -> Column:
    """Stand-in dividend prediction ``1 + sharpe_z / 2``."""
    return F.lit(1.0) + sharpe_z / 2


def segment_stand_in(ret_1y: Column) -> Column:
    """Stand-in segment prediction: 1 when the decayed one-year return is above the cutoff."""
    return F.when(ret_1y > RETURN_CUTOFF, 1).otherwise(0)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, MSE and RMSE of the stand-in dividend prediction over payment rows."""
    rows = funds.decayed_training_rows(spark, tables_dir)
    scored = rows.select(F.col("amount").alias("actual"), dividend_stand_in(F.col("sharpe_z")).alias("predicted"))
    return mt.regression_metrics(scored)


def _segment_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One row per fund standing for its labelled rows (payments x security rows).
    segs = funds.fund_segments(FundTables(spark, tables_dir))
    return segs.select(
        F.col("segment").cast("int").alias("actual"),
        segment_stand_in(F.col("ret_1y")).alias("predicted"),
        "n_payments",
    )


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and F1 of class 1 of the stand-in segment prediction."""
    return mt.binary_metrics(_segment_scored(spark, tables_dir), weight="n_payments")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows by actual and stand-in predicted segment (four cells)."""
    return mt.confusion_matrix(_segment_scored(spark, tables_dir), weight="n_payments")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in segment prediction."""
    return mt.classification_report(_segment_scored(spark, tables_dir), weight="n_payments")


def probability_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss and accuracy of the stand-in up-day probability ``sigmoid(mom_10)``."""
    feats = momentum_features(spark, tables_dir)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("mom_10")))
    return mt.probability_metrics(feats.select("label", p.alias("probability")))


def residual_extremes(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` smallest (best) and largest (worst) absolute errors, ties by ticker."""
    kept = rows.where(F.col("error").isNotNull())
    best = top_k(kept, [F.col("error").asc(), F.col("ticker").asc()], k).withColumn("kind", F.lit("best"))
    worst = top_k(kept, [F.col("error").desc(), F.col("ticker").asc()], k).withColumn("kind", F.lit("worst"))
    return best.unionByName(worst).select("kind", "rank", "ticker", "amount", "predicted", "error")


def prediction_residual_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst stand-in dividend predictions on each fund's first payment."""
    rows = funds.decayed_training_rows(spark, tables_dir)
    first = first_row_per_key(rows, "ticker", ["div_id"])
    scored = first.select(
        "ticker", "amount", dividend_stand_in(F.col("sharpe_z")).alias("predicted")
    ).withColumn("error", F.abs(F.col("amount") - F.col("predicted")))
    return residual_extremes(scored)


def holdout_split(spark: SparkSession, tables_dir: str, test_fraction: float = SEGMENT_TEST_FRACTION,
                  seed: int = SPLIT_SEED, group: str | None = None) -> DataFrame:
    """Seeded train/test assignment of the labelled rows."""
    rows = funds.labelled_payment_rows(FundTables(spark, tables_dir)).select("div_id", "ticker").distinct()
    return splits.holdout_split(rows, ["div_id", "ticker"], test_fraction, seed, group).select(
        "div_id", "ticker", "is_test"
    )


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five unshuffled folds of the labelled rows, stratified by segment."""
    rows = funds.labelled_payment_rows(FundTables(spark, tables_dir))
    folded = splits.stratified_folds(
        rows, "segment", [F.col("div_id").asc(), F.col("market_cap").asc_nulls_first()], k
    )
    return folded.select("div_id", "ticker", "segment", "fold")


# --- Statements of the same results for the test suite (DuckDB) ------------

_FUND_VIEWS = with_views(CLEAN_SCORES, CLEAN_DIVIDENDS, CLEAN_SECURITIES, DECAYED, TRAINING_ROWS, LABELLED)

_SCORED_SEGMENTS = _FUND_VIEWS.rstrip() + """,
scored AS (
  SELECT segment AS actual, CASE WHEN ret_1y > 8 THEN 1 ELSE 0 END AS predicted, n_payments FROM segments),
counts AS (
  SELECT CAST(coalesce(sum(n_payments), 0) AS BIGINT) AS n_rows,
         CAST(coalesce(sum(CASE WHEN actual = 1 AND predicted = 1 THEN n_payments ELSE 0 END), 0) AS BIGINT) AS tp,
         CAST(coalesce(sum(CASE WHEN actual = 0 AND predicted = 1 THEN n_payments ELSE 0 END), 0) AS BIGINT) AS fp,
         CAST(coalesce(sum(CASE WHEN actual = 1 AND predicted = 0 THEN n_payments ELSE 0 END), 0) AS BIGINT) AS fn,
         CAST(coalesce(sum(CASE WHEN actual = 0 AND predicted = 0 THEN n_payments ELSE 0 END), 0) AS BIGINT) AS tn
  FROM scored)
"""

REGRESSION_METRICS_SQL = with_views(CLEAN_SCORES, CLEAN_DIVIDENDS, DECAYED, TRAINING_ROWS) + """
SELECT count(*) AS n_rows, avg(abs(amount - (1 + sharpe_z / 2))) AS mae,
       avg((amount - (1 + sharpe_z / 2)) ^ 2) AS mse, sqrt(avg((amount - (1 + sharpe_z / 2)) ^ 2)) AS rmse
FROM training_rows WHERE amount IS NOT NULL AND sharpe_z IS NOT NULL"""

BINARY_METRICS_SQL = _SCORED_SEGMENTS + """
SELECT n_rows, tp, fp, fn, tn,
       (tp + tn) / nullif(n_rows, 0) AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 1.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts"""

CONFUSION_MATRIX_SQL = _SCORED_SEGMENTS + """
SELECT CAST(0 AS INTEGER) AS actual, CAST(0 AS INTEGER) AS predicted, tn AS n_rows FROM counts UNION ALL
SELECT 0, 1, fp FROM counts UNION ALL SELECT 1, 0, fn FROM counts UNION ALL SELECT 1, 1, tp FROM counts"""

CLASSIFICATION_REPORT_SQL = _SCORED_SEGMENTS.rstrip() + """,
r AS (
  SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         CAST(tn + fp AS BIGINT) AS s0, CAST(tp + fn AS BIGINT) AS s1, n_rows, coalesce((tp + tn) / nullif(n_rows, 0), 0) AS acc FROM counts),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
SELECT '1', p1, r1, f1, s1 FROM f UNION ALL
SELECT 'accuracy', NULL, NULL, acc, n_rows FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n_rows FROM f UNION ALL
SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), n_rows FROM f"""

PROBABILITY_METRICS_SQL = MOMENTUM_VIEWS + """,
p AS (SELECT CASE WHEN ret > 0 THEN 1 ELSE 0 END AS label, 1 / (1 + exp(-z_10)) AS prob FROM z),
c AS (SELECT label, prob, least(greatest(prob, 1e-7), 1 - 1e-7) AS pc FROM p)
SELECT count(*) AS n_rows, avg(-(label * ln(pc) + (1 - label) * ln(1 - pc))) AS log_loss,
       avg(CASE WHEN CAST(prob > 0.5 AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c"""

PREDICTION_RESIDUAL_EXTREMES_SQL = with_views(CLEAN_SCORES, CLEAN_DIVIDENDS, DECAYED, TRAINING_ROWS) + """,
first AS (
  SELECT ticker, amount, 1 + sharpe_z / 2 AS predicted, abs(amount - (1 + sharpe_z / 2)) AS error
  FROM training_rows QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY div_id) = 1),
kept AS (SELECT * FROM first WHERE error IS NOT NULL)
SELECT * FROM (
  SELECT 'best' AS kind, CAST(row_number() OVER (ORDER BY error, ticker) AS INTEGER) AS rank,
         ticker, amount, predicted, error FROM kept
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY error DESC, ticker) AS INTEGER),
         ticker, amount, predicted, error FROM kept) x
WHERE rank <= 5"""

STRATIFIED_FOLDS_SQL = _FUND_VIEWS.rstrip() + """,
rows AS (
  SELECT l.div_id, l.ticker, s.segment, l.market_cap FROM labelled l JOIN segments s USING (ticker)),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY div_id, market_cap NULLS FIRST) - 1 AS p,
         count(*) OVER (PARTITION BY segment) AS n FROM rows),
qr AS (SELECT *, n // 5 AS q, n - (n // 5) * 5 AS r FROM pos)
SELECT div_id, ticker, CAST(segment AS INTEGER) AS segment,
       CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1)
                 ELSE r + (p - r * (q + 1)) // CASE WHEN q = 0 THEN 1 ELSE q END END AS INTEGER) AS fold
FROM qr"""
