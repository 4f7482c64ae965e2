"""Hold-out evaluation over a folder of tables: every model's test-set scores in one table.

``holdout_scores`` holds ``(score_id, model_name, txn_id, label, fraud_probability)`` for each
candidate model. Every query groups by ``model_name``, so one pass evaluates all models; rows
written twice count twice, as they were scored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions import hash_int, is_flagged, r4, risk_level as band
from cardsentry.operators import bootstrap, metrics
from cardsentry.operators.calibration import CALIBRATED, Calibration, fit_calibration
from cardsentry.plans.preparation import materialize, raw_transactions
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import read_checked, table_path

HOLDOUT = "holdout_scores"
MODEL = "model_name"

HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField(MODEL, T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("fraud_probability", T.DoubleType()),
    ]
)


def holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, HOLDOUT), HOLDOUT_SCHEMA, what=HOLDOUT)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual x predicted counts per model at ``p > 0.5``, four rows each."""
    return metrics.confusion_matrix(holdout(spark, tables_dir), [MODEL])


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud-class counts, precision, recall and F1 per model at ``p > 0.5``."""
    return metrics.binary_metrics(holdout(spark, tables_dir), [MODEL])


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per model, ties counted as half, rounded to four decimals."""
    return metrics.roc_auc(holdout(spark, tables_dir), [MODEL])


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per model within 0.5 % relative error, from one histogram pass."""
    return metrics.approx_roc_auc(holdout(spark, tables_dir), [MODEL])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model."""
    return metrics.classification_report(holdout(spark, tables_dir), [MODEL])


def comparison_table(scored: DataFrame) -> DataFrame:
    return metrics.model_comparison(scored, MODEL)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of hold-out metrics per model, ranked by F1, also written as a table."""
    table = comparison_table(holdout(spark, tables_dir))
    path = os.path.join(run_dir(spark, "comparison"), "model_comparison")
    table.orderBy("position").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with the highest rounded F1; the first declared model wins ties."""
    return metrics.pick_best(comparison_table(holdout(spark, tables_dir)), MODEL)


def risk_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and frauds per model and risk band, empty bands included."""
    scored = holdout(spark, tables_dir).withColumn("risk_level", band(F.col("fraud_probability")))
    return metrics.risk_band_counts(scored, [MODEL])


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Decision ``p >= threshold`` on the unrounded probability, reported rounded."""
    p = F.col("fraud_probability")
    return holdout(spark, tables_dir).select(
        "score_id", MODEL, is_flagged(p, threshold).alias("is_fraud"), r4(p).alias("fraud_probability"),
        F.lit(float(threshold)).alias("threshold_used"),
    )


def risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band of every scored row from its unrounded probability."""
    p = F.col("fraud_probability")
    return holdout(spark, tables_dir).select("score_id", r4(p).alias("fraud_probability"), band(p).alias("risk_level"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model at 80 thresholds, also written as a table."""
    sweep = metrics.threshold_sweep(holdout(spark, tables_dir), [MODEL])
    path = os.path.join(run_dir(spark, "sweep"), "threshold_sweep")
    sweep.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cross_fitted_threshold(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """How good is each model at a tuned threshold on transactions that the tuning has not seen?"""
    fold = hash_int(seed, "fold", "txn_id") % F.lit(folds)
    return metrics.cross_fitted_threshold(holdout(spark, tables_dir), fold, MODEL)


def threshold_cost_curve(spark: SparkSession, tables_dir: str, review_fee: float = 5.0) -> DataFrame:
    """What each model costs at 80 thresholds, if a missed fraud costs its Amount and a flagged row a review."""
    amounts = raw_transactions(spark, tables_dir)
    return metrics.threshold_costs(holdout(spark, tables_dir).dropDuplicates(["score_id"]), amounts, review_fee, MODEL)


def bootstrap_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With so few frauds among the test rows, how certain is each model's F1, and how often would another model win?"""
    return bootstrap.bootstrap_f1(holdout(spark, tables_dir).dropDuplicates(["score_id"]), model=MODEL)


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real chance of fraud behind every score, by the calibration that is saved for new scores."""
    scored = materialize(holdout(spark, tables_dir).dropDuplicates(["score_id"]))
    path = os.path.join(run_dir(spark, "calibration"), "curves")
    fit_calibration(scored, MODEL).save(path)
    return Calibration.load(spark, path).transform(scored, MODEL).select("score_id", MODEL, "fraud_probability", CALIBRATED)


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid threshold with the highest rounded F1 per model; the lowest wins ties."""
    return metrics.best_threshold(metrics.threshold_sweep(holdout(spark, tables_dir), [MODEL]), [MODEL])


def tune_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole tuning job for the best model: sweep table, best threshold and updated metadata."""
    from cardsentry.jobs.tune import tune_scored

    result = tune_scored(spark, holdout(spark, tables_dir), run_dir(spark, "tune"))
    return result.best


def tuned_model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best model's metadata record after tuning, as written next to the model."""
    from cardsentry.jobs.tune import tune_scored

    result = tune_scored(spark, holdout(spark, tables_dir), run_dir(spark, "tune"))
    return result.metadata


def tuned_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual x predicted counts per model at its own best threshold (``p >= t``)."""
    scored = holdout(spark, tables_dir)
    best = metrics.best_threshold(metrics.threshold_sweep(scored, [MODEL]), [MODEL]).select(MODEL, "threshold")
    joined = scored.join(F.broadcast(best), MODEL)
    flagged = F.col("fraud_probability") >= F.col("threshold")
    return metrics.confusion_matrix(joined, [MODEL], flagged, extra=["threshold"]).select(
        MODEL, "actual", "predicted", "threshold", "n"
    )
