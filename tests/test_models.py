"""Model fitting against a direct solution, and identical scores after save and load."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from cardsentry.operators import models as mdl
from cardsentry.sources.schemas import FEATURES, KEY, LABEL


def training_rows(spark, n=400, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    z = 1.5 * x[:, 3] - 2.0 * x[:, 13] + 0.5 * x[:, 29] - 1.0
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(n)]
    schema = f"{KEY} long, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} int"
    return spark.createDataFrame(rows, schema), x, y


def newton_l2_logistic(x, y, iters=50):
    """Minimiser of 0.5 |w|^2 + sum log(1 + exp(-s (w.x + b))), intercept unpenalised."""
    a = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ theta))
        grad = a.T @ (p - y) + reg @ theta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_regression_matches_newton_solution(spark):
    df, x, y = training_rows(spark)
    model = mdl.fit(mdl.logistic_regression(df.count()), mdl.training_frame(df))
    theta = newton_l2_logistic(x, y)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.max(np.abs(got - theta)) < 1e-4


def test_saved_model_scores_identically(spark):
    df, _, _ = training_rows(spark, n=300)
    spec = mdl.random_forest(num_trees=10, max_depth=4)
    model = mdl.fit(spec, mdl.training_frame(df))
    before = {r.txn_id: r.fraud_probability for r in mdl.predict(model, df).collect()}
    folder = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "rf")
    mdl.save(model, folder, spec.name)
    name, features, reloaded = mdl.load(spark, folder)
    after = {r.txn_id: r.fraud_probability for r in mdl.predict(reloaded, df).collect()}
    assert name == "random_forest" and features == FEATURES and before == after


def test_predicted_label_agrees_with_probability(spark):
    df, _, _ = training_rows(spark, n=200)
    model = mdl.fit(mdl.logistic_regression(200), mdl.training_frame(df))
    scored = mdl.predict(model, df)
    assert scored.filter((F.col("predicted") == 1) != (F.col("fraud_probability") > 0.5)).count() == 0


def test_trees_do_not_depend_on_how_the_rows_are_stored(spark):
    df, _, _ = training_rows(spark, n=300)
    spec = mdl.random_forest(num_trees=5, max_depth=4)
    stored = [df.repartition(3), df.orderBy(F.desc(KEY)).coalesce(1)]
    first, second = (mdl.fit(spec, mdl.training_frame(rows)).toDebugString.split("\n", 1)[1] for rows in stored)
    assert first == second


def test_trees_grow_on_even_parts(spark):
    df, _, _ = training_rows(spark, n=800)
    uneven = df.where(f"{KEY} < 700").coalesce(1).union(df.where(f"{KEY} >= 700").repartition(20))
    sizes = mdl.in_even_parts(mdl.training_frame(uneven)).rdd.glom().map(len).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and sum(sizes) == 800 and max(sizes) < 300


def test_boosting_gets_one_part_for_each_core(spark):
    class Parts:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    df, _, _ = training_rows(spark, n=100)
    spec = replace(mdl.boosted_trees(), estimator=Parts())
    assert mdl.fit(spec, mdl.training_frame(df.repartition(20))) == spark.sparkContext.defaultParallelism
