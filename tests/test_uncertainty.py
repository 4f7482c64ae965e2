"""Calibrated scores, bootstrap replicates and shuffled features against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from cardsentry.functions import hour_from_time
from cardsentry.operators import importance
from cardsentry.operators.calibration import fit_calibration
from cardsentry.operators.ordering import next_value, range_buckets
from cardsentry.operators.scoring import active_artifact
from cardsentry.operators.validation import valid_transactions
from cardsentry.plans import evaluation, preparation, serving
from cardsentry.sources.schemas import DECLARED_MODELS, FEATURES
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


def closest_rising(scores: pd.DataFrame) -> dict[float, float]:
    """Pool neighbouring scores until their shares of frauds rise."""
    pools: list[list] = []
    for p, labels in scores.groupby("fraud_probability").label:
        pools.append([labels.sum(), len(labels), [p]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            frauds, rows, values = pools.pop()
            pools[-1] = [pools[-1][0] + frauds, pools[-1][1] + rows, pools[-1][2] + values]
    return {p: frauds / rows for frauds, rows, values in pools for p in values}


def test_calibration_of_a_few_scores(spark):
    rows = [("a", p, label) for p, label in [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.4, 1)]] + [("b", 0.2, 0)]
    scored = spark.createDataFrame(rows, "model_name string, fraud_probability double, label int")
    found = fit_calibration(scored).transform(scored).orderBy("model_name", "fraud_probability").collect()
    assert [r.calibrated_probability for r in found] == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 1, 0])
    assert fit_calibration(scored.limit(0)).transform(scored).isEmpty()


@pytest.mark.parametrize("scale", FOLDERS)
def test_calibrated_scores_equal_pooling_by_hand(spark, scale):
    scores = evaluation.holdout(spark, tables(scale)).dropDuplicates(["score_id"]).toPandas()
    found = {r.score_id: r.calibrated_probability for r in evaluation.calibrate_scores(spark, tables(scale)).collect()}
    assert len(found) == len(scores)
    for _, rows in scores.groupby("model_name"):
        assert [found[i] for i in rows.score_id] == pytest.approx(rows.fraud_probability.map(closest_rising(rows)).tolist())


def rounded_f1(tp, fp, fn):
    whole = 2 * tp + fp + fn
    return np.floor(np.where(whole > 0, 2 * tp / np.maximum(whole, 1), 0.0) * 1e4 + 0.5) / 1e4


@pytest.mark.parametrize("scale", FOLDERS)
def test_bootstrap_equals_drawing_by_hand(spark, scale):
    scores = evaluation.holdout(spark, tables(scale)).dropDuplicates(["score_id"]).toPandas()
    scores = scores.assign(flagged=scores.fraud_probability > 0.5, fraud=scores.label == 1)
    limits = np.cumsum([math.exp(-1) / math.factorial(w) for w in range(14)])
    weights = {
        t: np.searchsorted(limits, [int(hashlib.md5(f"42:boot:{r}:{t}".encode()).hexdigest()[:8], 16) / 2**32 for r in range(1000)], "right")
        for t in scores[scores.flagged | scores.fraud].txn_id.unique()
    }
    f1, point = {}, {}
    for model, rows in scores.groupby("model_name"):
        cells = [rows.flagged & rows.fraud, rows.flagged & ~rows.fraud, ~rows.flagged & rows.fraud]
        f1[model] = rounded_f1(*[sum((weights[t] for t in rows[c].txn_id), np.zeros(1000)) for c in cells])
        point[model] = float(rounded_f1(*[np.array(c.sum()) for c in cells]))
    names = sorted(f1, key=lambda m: (DECLARED_MODELS.index(m) if m in DECLARED_MODELS else 9, m))
    every = np.array([f1[m] for m in names])
    winner = np.where(every.max(axis=0) > 0, every.argmax(axis=0), -1)
    expected = {m: (point[m], np.sort(f1[m])[24], np.sort(f1[m])[974], (winner == i).mean()) for i, m in enumerate(names)}
    found = {r.model_name: tuple(r)[1:] for r in evaluation.bootstrap_f1(spark, tables(scale)).collect()}
    assert set(found) == set(expected) and all(found[m] == pytest.approx(expected[m]) for m in names)


def test_next_value_goes_round(spark):
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(50)], "id long, v array<double>")
    found = next_value(range_buckets(rows, ["id"], "range", 7), "range", ["id"], "v", "next").collect()
    assert {r.id: r.next for r in found} == {i: [float((i + 1) % 50)] for i in range(50)}


def area(z: np.ndarray, fraud: np.ndarray) -> float:
    ranks = pd.Series(z).rank().to_numpy()
    n = fraud.sum()
    return math.floor((ranks[fraud].sum() - n * (n + 1) / 2) / (n * (len(z) - n)) * 1e4 + 0.5) / 1e4


def test_importance_spreads_its_scores_over_small_parts(spark, monkeypatch):
    sizes, settings, rank = [], ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"], importance.roc_auc

    def ranked(scores, *args):
        sizes.extend(row["count"] for row in scores.groupBy(spark_partition_id()).count().collect())
        return rank(scores, *args)

    monkeypatch.setattr(importance, "SCORES_PER_PART", 500, raising=False)
    monkeypatch.setattr(importance, "roc_auc", ranked)
    before = [spark.conf.get(name) for name in settings]
    serving.feature_importance(spark, tables("sf0.001")).collect()
    assert sum(sizes) > 8000 and max(sizes) < 4000
    assert [spark.conf.get(name) for name in settings] == before


@pytest.mark.parametrize("scale", FOLDERS)
def test_importance_equals_shuffling_by_hand(spark, scale):
    model = active_artifact(serving.artifacts(spark, tables(scale)))
    rows = valid_transactions(preparation.raw_transactions(spark, tables(scale))).withColumn("Hour", hour_from_time("Time")).toPandas()
    rows["order"] = [hashlib.md5(f"42:shuffle:{t}".encode()).hexdigest() for t in rows.txn_id]
    rows = rows.sort_values(["order", "txn_id"])
    scaled = {"Amount": (rows.Amount - model.amount_center) / model.amount_scale, "Hour": (rows.Hour - model.hour_center) / model.hour_scale}
    parts = np.array([w * scaled.get(f, rows[f]).to_numpy() for f, w in zip(model.feature_names, model.coefficients)])

    def ranked(shuffled: str | None) -> float:
        z = np.full(len(rows), model.intercept)
        for name, part in zip(model.feature_names, parts):
            z = z + (np.roll(part, -1) if name == shuffled else part)
        return area(z, (rows.Class == 1).to_numpy())

    found = {r.feature: tuple(r)[1:] for r in serving.feature_importance(spark, tables(scale)).collect()}
    assert list(found) == FEATURES
    for name in FEATURES:
        assert found[name] == pytest.approx((ranked(None), ranked(name), ranked(None) - ranked(name)), abs=1e-9)
