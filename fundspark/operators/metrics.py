"""Evaluation metrics as aggregations over prediction columns.

Every metric is one grouped aggregation (partial per task, one small
shuffle), so it scales with the scored table and never collects rows.
Counts may be weighted by a column so that callers can evaluate compact
rows that each stand for several labelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROBABILITY_CLIP = 1e-7


def _w(weight: str | None) -> Column:
    return F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n_rows, MAE, MSE and RMSE over rows where both values exist."""
    e = F.col(actual) - F.col(predicted)
    kept = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return kept.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))


def confusion_counts(df: DataFrame, actual: str, predicted: str, weight: str | None = None,
                     group_by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn and n_rows for class 1 (one row, or one per group)."""
    a, p, w = F.col(actual), F.col(predicted), _w(weight)

    def cnt(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    return df.groupBy(*group_by).agg(
        cnt(F.lit(True)).alias("n_rows"),
        cnt((a == 1) & (p == 1)).alias("tp"),
        cnt((a == 0) & (p == 1)).alias("fp"),
        cnt((a == 1) & (p == 0)).alias("fn"),
        cnt((a == 0) & (p == 0)).alias("tn"),
    )


def f1_of_class1(tp: Column, fp: Column, fn: Column) -> Column:
    """2tp / (2tp + fp + fn); 1 when undefined (no positives anywhere)."""
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double"), F.lit(1.0))


def binary_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                   weight: str | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """n_rows, confusion counts, accuracy and F1 of class 1 (accuracy is null over no rows)."""
    c = confusion_counts(df, actual, predicted, weight, group_by)
    return c.select(
        *group_by, "n_rows", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("n_rows")).cast("double").alias("accuracy"),
        f1_of_class1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     weight: str | None = None) -> DataFrame:
    """Four rows (actual, predicted, n_rows), empty cells included as 0."""
    c = confusion_counts(df, actual, predicted, weight)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n_rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n_rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n_rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n_rows")),
    )
    return c.select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n_rows").cast("long")
    )


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                          weight: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted
    averages; undefined ratios are 0."""
    c = confusion_counts(df, actual, predicted, weight)

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num, den).cast("double"), F.lit(0.0))

    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n_rows"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (tp + fn).alias("s1"), n.alias("n"), ratio(tp + tn, n).alias("acc"),
    )
    f = f.withColumn("f0", ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))).withColumn(
        "f1", ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    )

    def wavg(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("s0") + F.col("s1"))

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"), precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", null, null, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    return f.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def probability_metrics(df: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """n_rows, mean log loss (p clipped to [1e-7, 1 - 1e-7]) and accuracy at 0.5."""
    p = F.least(F.greatest(F.col(probability), F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = F.when((F.col(probability) > 0.5).cast("int") == F.col(label), 1.0).otherwise(0.0)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy"))


def metric_rows(section: str, df: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row metrics frame into long (section, name, value) rows."""
    cells = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
    return df.select(F.lit(section).alias("section"), F.inline(cells))
