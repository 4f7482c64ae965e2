"""Hand-sized cases for the scalar rules, the metrics and the threshold sweep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.functions import hour_from_time, r4, risk_level
from cardsentry.operators import metrics
from cardsentry.operators.features import RobustScale, fit_robust_scaler

# (label, p) pairs: three frauds and five legitimate rows.
EXAMPLE = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.4), (0, 0.29), (0, 0.1), (0, 0.05)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame([("m", lbl, p) for lbl, p in EXAMPLE], "model_name string, label int, fraud_probability double")


def test_hour_of_day_truncates_toward_zero_and_wraps(spark):
    times = [0.0, 3599.9, 3600.0, 86399.0, 86400.0, -1.0, -3600.0, -3601.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(t,) for t in times], "Time double")
    got = [r[0] for r in df.select(hour_from_time("Time")).collect()]
    assert got == [0, 0, 1, 23, 0, 0, 23, 23, None, None, None]


def test_r4_rounds_half_up_in_doubles(spark):
    df = spark.createDataFrame([(0.12345,), (0.66666,), (0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(r4("x")).collect()] == [0.1235, 0.6667, 0.5, None]


def test_risk_bands_use_the_unrounded_probability(spark):
    df = spark.createDataFrame([(0.39996,), (0.4,), (0.69999,), (0.7,)], "p double")
    assert [r[0] for r in df.select(risk_level("p")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_binary_metrics_and_auc_of_the_example(spark, example):
    m = metrics.binary_metrics(example, ["model_name"]).first()
    assert (m.tp, m.fp, m.fn, m.tn, m.f1) == (2, 1, 1, 4, 0.6667)
    assert metrics.roc_auc(example, ["model_name"]).first().roc_auc == 0.9


def test_confusion_matrix_keeps_empty_cells(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.2)], "model_name string, label int, fraud_probability double")
    cells = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(df, ["model_name"]).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_sweep_of_the_example(spark, example):
    sweep = {round(r.threshold, 2): r for r in metrics.threshold_sweep(example, ["model_name"]).collect()}
    assert len(sweep) == 80 and min(sweep) == 0.10 and max(sweep) == 0.89
    assert sweep[0.29].fp == 3 and sweep[0.30].fp == 2
    assert all(sweep[t / 100].f1 == 0.8571 for t in range(41, 51))
    recalls = [sweep[t].recall for t in sorted(sweep)]
    assert recalls == sorted(recalls, reverse=True)
    best = metrics.best_threshold(metrics.threshold_sweep(example, ["model_name"]), ["model_name"]).first()
    assert round(best.threshold, 2) == 0.41


def test_nothing_flagged_gives_zero_rows_and_lowest_threshold(spark):
    df = spark.createDataFrame([("m", 1, 0.05), ("m", 0, 0.01)], "model_name string, label int, fraud_probability double")
    sweep = metrics.threshold_sweep(df, ["model_name"]).collect()
    assert len(sweep) == 80 and all(r.tp == 0 and r.fp == 0 and r.f1 == 0.0 for r in sweep)
    best = metrics.best_threshold(metrics.threshold_sweep(df, ["model_name"]), ["model_name"]).first()
    assert best.threshold == 0.1


def test_grid_buckets_place_values_that_float_products_misplace(spark):
    values = [0.29, 0.57, 0.58, 0.1, 0.89, 0.9, 0.3]
    df = spark.createDataFrame([("m", 1, v) for v in values], "model_name string, label int, fraud_probability double")
    sweep = {round(r.threshold, 2): r.tp for r in metrics.threshold_sweep(df, ["model_name"]).collect()}
    for t in sweep:
        assert sweep[t] == sum(1 for v in values if v >= t)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.6)], "model_name string, label int, fraud_probability double")
    assert metrics.roc_auc(df, ["model_name"]).first().roc_auc is None


def test_model_ties_go_to_the_first_declared(spark):
    rows = [("boosted_trees", 1, 0.9), ("boosted_trees", 0, 0.1), ("random_forest", 1, 0.9), ("random_forest", 0, 0.1)]
    df = spark.createDataFrame(rows, "model_name string, label int, fraud_probability double")
    best = metrics.pick_best(metrics.model_comparison(df), "model_name").first()
    assert best.model_name == "random_forest"


def test_every_f1_zero_is_an_error(spark):
    df = spark.createDataFrame([("m", 1, 0.1), ("m", 0, 0.2)], "model_name string, label int, fraud_probability double")
    with pytest.raises(ValueError, match="no best model"):
        metrics.pick_best(metrics.model_comparison(df), "model_name")


def test_classification_report_rows(spark, example):
    rep = {r.row_label: r for r in metrics.classification_report(example, ["model_name"]).collect()}
    assert set(rep) == {"Legitimate", "Fraud", "accuracy", "macro avg", "weighted avg"}
    assert rep["Fraud"].support == 3 and rep["Legitimate"].support == 5 and rep["accuracy"].support == 8
    assert rep["accuracy"].f1 == 0.75 and rep["accuracy"].precision is None
    assert rep["macro avg"].f1 == r4_py((2 * 2 / (4 + 2) + 2 * 4 / (8 + 2)) / 2)


def r4_py(x: float) -> float:
    import math

    return math.floor(x * 10000 + 0.5) / 10000


def test_robust_scaler_interpolates_and_guards_zero_range(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in [1, 2, 3, 4, 10, 100]], "Amount double, Hour double")
    model = fit_robust_scaler(df)
    a = model.get("Amount")
    assert (a.q25, a.center, a.q75, a.scale) == (2.25, 3.5, 8.5, 6.25)
    assert model.get("Hour").scale == 1.0
    out = model.transform(df).filter(F.col("Amount") > 15).first()
    assert round(out.Amount, 2) == 15.44
    zero = fit_robust_scaler(spark.createDataFrame([(float(v), 1.0) for v in [5, 5, 5, 5, 5, 9]], "Amount double, Hour double"))
    assert zero.get("Amount").scale == 1.0
    assert RobustScale("x", 1.0, 2.0, 1.0).scale == 1.0
