"""Segment classifier: fit, cross-validation and the evaluation report.

The classifier learns the rule segment from the four decayed metrics.  The
rows are the labelled payment rows; the split is a seeded hash, the folds
are contiguous blocks per class.  Each fit is one distributed MLlib job;
only metrics come back to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.models import trees
from fundspark.models.registry import ModelRegistry
from fundspark.operators import metrics as mt
from fundspark.operators import splits
from fundspark.plans import funds
from fundspark.plans.base import FundTables
from fundspark.plans.evaluation import SEGMENT_TEST_FRACTION, SPLIT_SEED
from fundspark.session import materialize

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ["ret_1y", "sharpe_z", "vol_z", "drawdown_z"]
N_FOLDS = 5


def classifier_rows(t: FundTables, test_fraction: float = SEGMENT_TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    rows = funds.labelled_payment_rows(t)
    return splits.holdout_split(rows, ["div_id", "ticker"], test_fraction, seed)


@dataclass
class SegmentFit:
    scored: DataFrame
    model: PipelineModel


def fit_and_score(train: DataFrame, rows: DataFrame, **forest) -> tuple[DataFrame, PipelineModel]:
    """Fit on ``train`` and score every row of ``rows``; both may lack features.

    Without a training row every row gets the probability 0.
    """
    n_train = train.count()
    if n_train:
        laid_out = trees.canonical_layout(train, ["div_id", "ticker"], trees.train_partitions(n_train))
        model = trees.forest_classifier(laid_out, SEGMENT_FEATURES, "segment", **forest)
    else:
        model = trees.constant_model("probability", 0.0)
    return score_rows(model, rows), model


def fit_segment_classifier(t: FundTables) -> SegmentFit:
    """Fit on the complete training rows.  If there is none, the model is the training rows' share of class 1."""
    rows = materialize(classifier_rows(t), "labelled")
    train = rows.where(~F.col("is_test"))
    known = train.where(trees.complete(train, SEGMENT_FEATURES))
    if known.isEmpty():
        log.warning("segment classifier: no complete training rows; every row gets the training rows' class shares")
        model = trees.constant_model("probability", train.agg(F.avg("segment")).first()[0] or 0.0)
        return SegmentFit(score_rows(model, rows), model)
    return SegmentFit(*fit_and_score(known, rows))


def segment_classifier_fit(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Forest predictions of the segment for every labelled row.

    The model becomes the newest version of ``segment`` among the saved models in ``models_dir``.
    """
    fit = fit_segment_classifier(FundTables(spark, tables_dir))
    ModelRegistry(spark, models_dir).publish("segment", fit.model.save)
    return fit.scored.select("div_id", "ticker", "segment", "predicted", "probability", "is_test")


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of class 1 and ``predicted`` to rows with the four metrics."""
    scored = trees.with_class1(model.transform(rows))
    return trees.drop_model_columns(scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int")))


def cross_validate(t: FundTables, k: int = N_FOLDS) -> DataFrame:
    """Refit on k-1 folds and score the held-out fold, for every fold; one without rows has no figures."""
    rows = funds.labelled_payment_rows(t)
    folded = splits.stratified_folds(rows, "segment", [F.col("div_id").asc(), F.col("market_cap").asc_nulls_first()], k)
    folded = materialize(folded, "folds")
    parts = [fit_and_score(folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold))[0].select("fold", "segment", "predicted")
             for fold in range(k)]
    metrics = mt.binary_metrics(reduce(DataFrame.unionByName, parts), "segment", "predicted", group_by=["fold"])
    folds = t.spark.range(k).select(F.col("id").cast("int").alias("fold"))
    per_fold = folds.join(metrics.select(F.col("fold").cast("int"), "accuracy", "f1", "n_rows"), "fold", "left").select(
        "fold", "accuracy", "f1", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    per_fold = materialize(per_fold, "fold-figures")
    mean = per_fold.agg(
        F.lit(None).cast("int").alias("fold"), F.avg("accuracy").alias("accuracy"), F.avg("f1").alias("f1"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
    return per_fold.unionByName(mean)


def segment_cross_validation(spark: SparkSession, tables_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per-fold and mean accuracy and F1 of the segment classifier."""
    return cross_validate(FundTables(spark, tables_dir), k)


def segment_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance, holdout metrics, confusion matrix, per-class report and
    cross-validation as one long (section, name, value) table."""
    t = FundTables(spark, tables_dir)
    fit = fit_segment_classifier(t)
    test = fit.scored.where(F.col("is_test") & F.col("predicted").isNotNull())

    balance = funds.fund_segments(t).groupBy("segment").agg(F.sum("n_payments").alias("n"))
    balance = balance.select(
        F.lit("balance").alias("section"), F.concat(F.lit("n_"), F.col("segment").cast("string")).alias("name"),
        F.col("n").cast("double").alias("value"),
    )
    holdout = mt.metric_rows("holdout", mt.binary_metrics(test, "segment", "predicted"),
                             ["n_rows", "accuracy", "f1"])
    confusion = mt.metric_rows("confusion", mt.confusion_counts(test, "segment", "predicted"),
                               ["tp", "fp", "fn", "tn"])
    report = mt.classification_report(test, "segment", "predicted")
    report_rows = report.select(
        F.lit("report").alias("section"),
        F.inline(F.array(
            *[F.struct(
                F.when(F.col("label").isin("0", "1"), F.concat(F.lit(m + "_"), F.col("label")))
                .when(F.col("label") == "accuracy", F.lit("accuracy" if m == "f1" else f"accuracy_{m}"))
                .otherwise(F.concat(F.regexp_replace(F.col("label"), " avg", ""), F.lit(f"_{m}"))).alias("name"),
                F.col(m).cast("double").alias("value"),
            ) for m in ("precision", "recall", "f1", "support")]
        )),
    ).where(F.col("value").isNotNull() & ~F.col("name").isin("accuracy_support"))
    cv = cross_validate(t)
    prefix = F.coalesce(F.concat(F.lit("fold_"), F.col("fold").cast("string")), F.lit("mean"))
    cv_rows = cv.select(
        F.lit("cv").alias("section"),
        F.inline(F.array(*[
            F.struct(F.concat(prefix, F.lit(f"_{m}")).alias("name"), F.col(m).cast("double").alias("value"))
            for m in ("accuracy", "f1")
        ])),
    )
    return balance.unionByName(holdout).unionByName(confusion).unionByName(report_rows).unionByName(cv_rows)


def write_segment_model_report(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the long report table (overwritten on rerun)."""
    from fundspark.sources.files import write_result

    return write_result(segment_model_report(spark, tables_dir), f"{out_dir}/segment_model_report")
