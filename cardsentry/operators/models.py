"""The three candidate classifiers as MLlib estimators, fitting, scoring, saving and loading.

Parameters are those of the original job: an L2 logistic regression with strength 1, a
100-tree Gini random forest of depth 10 with 5 candidate features per split, and 100 rounds of
depth-6 boosting with learning rate 0.1 and frauds weighted 577. MLlib's boosting is first-order
without leaf regularisation, so its scores differ from other boosting libraries; its ranking
quality is what the checks look at.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.schemas import FEATURES, KEY, LABEL

SEED = 42
FRAUD_WEIGHT = 577.0
VECTOR = "features_vec"
WEIGHT = "weight"
# Trees are grown on parts of at most about this many rows.
ROWS_PER_PART = 1_000_000

_MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}


@dataclass(frozen=True)
class ModelSpec:
    """A named estimator, whether it needs the fraud weight column and whether it grows trees."""

    name: str
    estimator: Estimator
    weighted: bool = False
    params: dict = field(default_factory=dict)
    trees: bool = False


def logistic_regression(n_train: int, max_iter: int = 1000, tol: float = 1e-9) -> ModelSpec:
    """Minimiser of ``0.5 |w|^2 + sum log(1 + exp(-s (w.x + b)))`` (L2 strength 1, free intercept).

    MLlib minimises the mean loss plus ``regParam / 2 |w|^2``; ``regParam = 1 / n_train`` gives
    the same minimiser. ``standardization=False`` penalises the weights of the given features.
    """
    est = LogisticRegression(
        featuresCol=VECTOR, labelCol=LABEL, maxIter=max_iter, tol=tol,
        regParam=1.0 / max(1, n_train), elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return ModelSpec("logistic_regression", est, False, {"C": 1.0, "max_iter": max_iter, "tol": tol})


def random_forest(num_trees: int = 100, max_depth: int = 10, seed: int = SEED) -> ModelSpec:
    """Bootstrap-bagged Gini trees, 5 candidate features per split; probability = mean over trees."""
    est = RandomForestClassifier(
        featuresCol=VECTOR, labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, impurity="gini",
        featureSubsetStrategy="5", bootstrap=True, subsamplingRate=1.0, seed=seed,
    )
    params = {"n_estimators": num_trees, "max_depth": max_depth, "seed": seed}
    return ModelSpec("random_forest", est, False, params, trees=True)


def boosted_trees(rounds: int = 100, max_depth: int = 6, learning_rate: float = 0.1, fraud_weight: float = FRAUD_WEIGHT, seed: int = SEED) -> ModelSpec:
    """Gradient-boosted trees with logistic loss; frauds weighted ``fraud_weight``."""
    est = GBTClassifier(
        featuresCol=VECTOR, labelCol=LABEL, maxIter=rounds, maxDepth=max_depth, stepSize=learning_rate,
        lossType="logistic", seed=seed, weightCol=WEIGHT,
    )
    params = {"n_estimators": rounds, "max_depth": max_depth, "learning_rate": learning_rate, "scale_pos_weight": fraud_weight, "seed": seed}
    return ModelSpec("boosted_trees", est, True, params, trees=True)


def declared_models(n_train: int) -> list[ModelSpec]:
    """The candidate models in declared order: logistic regression, random forest, boosted trees."""
    return [logistic_regression(n_train), random_forest(), boosted_trees()]


def assemble(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add the feature vector in the fixed feature order; fails on NULL, so validate first."""
    return VectorAssembler(inputCols=features or list(FEATURES), outputCol=VECTOR, handleInvalid="error").transform(df)


def training_frame(train: DataFrame, fraud_weight: float = FRAUD_WEIGHT) -> DataFrame:
    """Train rows with the feature vector and the fraud weight column."""
    weight = F.when(F.col(LABEL) == 1, F.lit(float(fraud_weight))).otherwise(F.lit(1.0))
    return assemble(train).select(KEY, VECTOR, LABEL, weight.alias(WEIGHT))


def in_even_parts(train: DataFrame) -> DataFrame:
    """``train`` in parts of about equal size, one for each core or a multiple of that, each in key order.

    Every level of every tree waits for the largest part, and every part, even an empty one, adds up
    statistics of all nodes. The order makes the draws of a seed independent of how the rows were stored.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, math.ceil(train.count() / (cores * ROWS_PER_PART)))
    return train.repartition(parts, KEY).sortWithinPartitions(KEY)


def fit(spec: ModelSpec, train: DataFrame) -> Model:
    """Fit ``spec`` on prepared train rows (see ``training_frame``)."""
    data = train if spec.weighted else train.drop(WEIGHT)
    return spec.estimator.fit(in_even_parts(data) if spec.trees else data)


def predict(model: Model, rows: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """``txn_id, label, fraud_probability, predicted`` with ``predicted = p > cutoff``."""
    scored = model.transform(assemble(rows).select(KEY, VECTOR, LABEL))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        KEY,
        F.col(LABEL).alias("label"),
        p.alias("fraud_probability"),
        F.when(p > F.lit(cutoff), 1).otherwise(0).alias("predicted"),
    )


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, features: list[str] | None = None) -> DataFrame:
    """``feature, coefficient`` rows, the intercept as feature 'intercept'."""
    names = features or list(FEATURES)
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def save(model: Model, path: str, name: str, features: list[str] | None = None) -> None:
    """Save a fitted model with its name and feature order."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = json.dumps({"model_name": name, "feature_names": features or list(FEATURES)})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "spec"))


def load(spark: SparkSession, path: str) -> tuple[str, list[str], Model]:
    """``(model_name, feature_names, model)`` saved by ``save``; fails if any part is missing."""
    spec = json.loads(spark.read.text(os.path.join(path, "spec")).first()["value"])
    cls = _MODEL_CLASSES[spec["model_name"]]
    return spec["model_name"], spec["feature_names"], cls.load(os.path.join(path, "model"))
