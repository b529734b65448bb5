"""Fund screening jobs: decayed metrics, growth/value labels, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.operators import segments as seg
from fundspark.operators.ranking import first_row_per_key
from fundspark.plans.base import FundTables
from fundspark.plans.sql_views import (
    CLEAN_DIVIDENDS, CLEAN_SCORES, CLEAN_SECURITIES, DECAYED, LABELLED, TRAINING_ROWS, with_views,
)

APPROX_QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the rows


def decayed_fund_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fund, exponentially time-decayed means of the four scoring metrics."""
    return FundTables(spark, tables_dir).decayed.select(
        "ticker", "ret_1y", "sharpe_z", "vol_z", "drawdown_z", "n_rows"
    )


def decayed_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dividend payment with its fund's decayed metrics."""
    t = FundTables(spark, tables_dir)
    return seg.training_rows(t.dividends, t.decayed)


def _fund_rows(t: FundTables) -> DataFrame:
    return t.fund_rows


def label_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-wide risk and growth thresholds over the labelled payment rows."""
    return seg.label_thresholds(_fund_rows(FundTables(spark, tables_dir)))


def fund_segments(t: FundTables) -> DataFrame:
    rows = _fund_rows(t)
    return seg.fund_segments(seg.flag_rows(rows, seg.label_thresholds(rows)))


def segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth (1) or value (0) label of every listed paying fund."""
    return fund_segments(FundTables(spark, tables_dir)).select(
        "ticker", "market_cap", "ratio", "risk_flag", "growth_flag", "segment", "n_payments"
    )


def segment_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled payment rows per segment, the larger class ranked first."""
    counts = fund_segments(FundTables(spark, tables_dir)).groupBy("segment").agg(
        F.sum("n_payments").alias("n_rows")
    )
    # At most two rows: a plain window is fine here.
    return counts.select(
        F.col("segment").cast("int").alias("segment"),
        "n_rows",
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("segment"))).cast("int").alias("rank"),
    )


def fund_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed paying funds ranked within the growth and value segments."""
    return seg.recommend_funds(fund_segments(FundTables(spark, tables_dir)))


def segment_recommendations_top_k(spark: SparkSession, tables_dir: str, preference: str = "risk_taking",
                                  k: int = 5) -> DataFrame:
    """The ``k`` best funds for an investor preference (``risk_taking`` or ``safe``)."""
    segment = seg.preference_segment(preference)
    recs = fund_recommendations(spark, tables_dir)
    return recs.where((F.col("segment") == segment) & (F.col("rank") <= k))


def approx_growth_threshold(spark: SparkSession, tables_dir: str, q: float = seg.GROWTH_QUANTILE) -> DataFrame:
    """Approximate growth quantile from a mergeable sketch over the payment rows.

    For fund sets too large for the exact quantile: every task summarizes
    its rows and only the sketches meet.
    """
    t = FundTables(spark, tables_dir)
    labelled = seg.training_rows(t.dividends, t.decayed).join(t.securities.select("ticker", "market_cap"), "ticker")
    ratio = seg.return_per_cap(F.col("ret_1y"), F.col("market_cap"))
    return labelled.select(ratio.alias("ratio")).agg(
        F.percentile_approx("ratio", q, APPROX_QUANTILE_ACCURACY).alias("growth_threshold_approx"),
        F.count("ratio").alias("n_rows"),
    )


def first_payment_per_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's first recorded payment (smallest div_id, i.e. load order)."""
    t = FundTables(spark, tables_dir)
    return first_row_per_key(t.dividends, "ticker", ["div_id"]).select(
        "ticker", "div_id", "amount", "ex_date", "pay_freq"
    )


_FUND_VIEWS = with_views(CLEAN_SCORES, CLEAN_DIVIDENDS, CLEAN_SECURITIES, DECAYED, TRAINING_ROWS, LABELLED)

DECAYED_FUND_METRICS_SQL = with_views(CLEAN_SCORES, DECAYED) + "SELECT * FROM decayed"

DECAYED_TRAINING_ROWS_SQL = with_views(CLEAN_SCORES, CLEAN_DIVIDENDS, DECAYED, TRAINING_ROWS) + (
    "SELECT * FROM training_rows"
)

LABEL_THRESHOLDS_SQL = _FUND_VIEWS + (
    "SELECT mean_sharpe, mean_vol, mean_drawdown, risk_threshold, growth_threshold, n_rows FROM thresholds"
)

SEGMENT_LABELS_SQL = _FUND_VIEWS + (
    "SELECT ticker, market_cap, ratio, risk_flag, growth_flag, segment, n_payments FROM segments"
)

SEGMENT_CLASS_COUNTS_SQL = _FUND_VIEWS + """
SELECT CAST(segment AS INTEGER) AS segment, CAST(sum(n_payments) AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY sum(n_payments) DESC, segment) AS INTEGER) AS rank
FROM segments GROUP BY segment"""

FUND_RECOMMENDATIONS_SQL = _FUND_VIEWS + """
SELECT CAST(segment AS INTEGER) AS segment,
       CASE WHEN segment = 1 THEN 'risk_taking' ELSE 'safe' END AS preference,
       ticker, ret_1y, score,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY score DESC NULLS LAST, ticker) AS INTEGER) AS rank
FROM (SELECT *, -0.5 * sharpe_z + 0.3 * vol_z + 0.2 * drawdown_z + 0.5 * ret_1y AS score FROM segments) s"""

SEGMENT_RECOMMENDATIONS_TOP_K_SQL = (
    "SELECT * FROM (" + FUND_RECOMMENDATIONS_SQL + ") r WHERE segment = 1 AND rank <= 5"
)

FIRST_PAYMENT_PER_FUND_SQL = with_views(CLEAN_DIVIDENDS) + """
SELECT ticker, div_id, amount, ex_date, pay_freq FROM clean_dividends
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY div_id) = 1"""


def labelled_payment_rows(t: FundTables) -> DataFrame:
    """Labelled rows (one per payment and matching security row) with the
    fund's segment: the rows the segment classifier learns from."""
    segments = fund_segments(t).select("ticker", F.col("segment").cast("int").alias("segment"))
    rows = seg.training_rows(t.dividends, t.decayed).join(t.securities.select("ticker", "market_cap"), "ticker")
    return rows.join(segments, "ticker")


def write_recommendations(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the ranked funds, one folder per preference (overwritten on rerun)."""
    from fundspark.sources.files import write_result

    return write_result(fund_recommendations(spark, tables_dir), f"{out_dir}/fund_recommendations",
                        partition_by=["preference"])
