"""Model queries over a folder of tables: fit, score, compare and report.

Each query prepares and fits on the rows that the tables hold when it is called.
"""

from __future__ import annotations

import os

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import r4, risk_level
from cardsentry.jobs import prepare, score, tune
from cardsentry.jobs import train as train_job
from cardsentry.jobs.train import run_frames, score_test
from cardsentry.operators import features as feat
from cardsentry.operators import models as mdl
from cardsentry.operators import sampling
from cardsentry.plans.preparation import TRANSACTIONS, materialize, prepare_frames, raw_transactions, valid_with_hour
from cardsentry.sources.schemas import FEATURES, KEY, LABEL
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path


def prepared_sets(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the preparation chain, materialised once for the query."""
    out = materialize(prepare_frames(spark, raw_transactions(spark, tables_dir)).output)
    return tuple(out.filter(F.col("split") == name).drop("split") for name in ("train", "test"))


def _spec(name: str, n_train: int) -> mdl.ModelSpec:
    return {s.name: s for s in mdl.declared_models(n_train)}[name]


def _fitted(train: DataFrame, name: str) -> Model:
    return mdl.fit(_spec(name, train.count()), mdl.training_frame(train))


def _saved_and_reloaded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Fit, save, reload and score the test rows with the reloaded model."""
    train, test = prepared_sets(spark, tables_dir)
    model_dir = os.path.join(run_dir(spark, f"model-{name}"), "model")
    mdl.save(_fitted(train, name), model_dir, name, list(FEATURES))
    _, _, reloaded = mdl.load(spark, model_dir)
    return mdl.predict(reloaded, test).select(KEY, "label", "fraud_probability")


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the L2 logistic regression on the balanced train rows; saved."""
    train, _ = prepared_sets(spark, tables_dir)
    model = _fitted(train, "logistic_regression")
    mdl.save(model, os.path.join(run_dir(spark, "model-logistic_regression"), "model"), "logistic_regression")
    return mdl.logistic_coefficients(spark, model)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row fraud probabilities of the 100-tree random forest, scored by the saved model."""
    return _saved_and_reloaded(spark, tables_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row fraud probabilities of the 100-round boosted trees, scored by the saved model."""
    return _saved_and_reloaded(spark, tables_dir, "boosted_trees")


def predict(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """``model_name, txn_id, fraud_probability, predicted`` (``p > 0.5``) for every test row."""
    train, test = prepared_sets(spark, tables_dir)
    scored = mdl.predict(_fitted(train, model_name), test)
    return scored.select(F.lit(model_name).alias("model_name"), KEY, "fraud_probability", "predicted")


def _train_job(spark: SparkSession, tables_dir: str):
    return run_frames(spark, *prepared_sets(spark, tables_dir), run_dir(spark, "train"))


def train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions on every raw transaction by the best model trained and tuned on them.

    The preparation, training, tuning and scoring jobs run one after another, each from what the one
    before it saved.
    """
    transactions, folder = table_path(tables_dir, TRANSACTIONS), run_dir(spark, "train-and-score")
    prepared = prepare.run(spark, transactions, os.path.join(folder, "prepared"))
    trained = train_job.run(spark, os.path.join(folder, "prepared"), os.path.join(folder, "models"))
    tune.run(spark, trained.model_dir, prepared.paths["test"])
    return score.run(spark, trained.model_dir, transactions, os.path.join(folder, "scored"))


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job: metrics of the three models on the test rows and which one is best."""
    result = _train_job(spark, tables_dir)
    return result.comparison.select(
        "model_name", "f1", "precision", "recall", "roc_auc", (F.col("model_name") == F.lit(result.best_model)).alias("is_best")
    )


def best_model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata record the training job writes next to its best model."""
    return _train_job(spark, tables_dir).metadata.select(
        "model_name", "metrics", "feature_names", "best_threshold", "tuned_metrics"
    )


def holdout_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which held-out transactions look fraudulent, and how risky is each?

    Valid rows get Hour, an exact stratified split and train-fitted robust scaling; a logistic
    model is fitted on the unbalanced scaled train rows and scores each test row with its
    probability, decision at 0.5 and risk band.
    """
    split = materialize(sampling.stratified_split(valid_with_hour(spark, tables_dir)))
    scaler = feat.fit_robust_scaler(split.filter(F.col("split") == "train"))
    scaled = scaler.transform(split).select(KEY, "split", *FEATURES, LABEL)
    train = scaled.filter(F.col("split") == "train")
    test = scaled.filter(F.col("split") == "test")
    spec = mdl.logistic_regression(train.count())
    model, _ = score_test(spec, train, test)
    scored = mdl.predict(model, test)
    p = F.col("fraud_probability")
    return scored.select(
        KEY,
        (p >= F.lit(0.5)).alias("is_fraud"),
        r4(p).alias("fraud_probability"),
        F.lit(0.5).alias("threshold_used"),
        risk_level(p).alias("risk_level"),
    )
