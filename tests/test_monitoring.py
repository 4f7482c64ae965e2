"""Drift, late arrivals, explanations, candidate models, cross-fitted thresholds and costs against plain versions."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cardsentry.operators.drift import feature_shift, late_arrivals
from cardsentry.operators.scoring import active_artifact, linear_artifacts
from cardsentry.plans import evaluation, preparation, serving
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


def test_shift_of_small_sets(spark):
    train, current = (spark.createDataFrame([(float(v), 1.0) for v in values], "a double, b double") for values in ([1, 2, 3, 4], [3, 4]))
    got = {r.feature: tuple(r)[1:] for r in feature_shift(train, current, ["a", "b"]).collect()}
    assert got == {"a": (4, 2, 2.5, 3.5, 0.5), "b": (4, 2, 1.0, 1.0, 0.0)}
    got = feature_shift(train, current.limit(0), ["a"]).first()
    assert tuple(got) == ("a", 4, 0, 2.5, None, None)


def test_shift_equals_numpy(spark):
    folder = tables("sf0.01")
    train = preparation.split_rows(spark, folder).where("split = 'train'").toPandas()
    current = serving.accepted_once(spark, folder).toPandas()
    for row in serving.score_drift(spark, folder).collect():
        a, b = np.sort(train[row.feature].astype(float)), np.sort(current[row.feature].astype(float))
        every = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b)).max()
        assert (row.n_train, row.n_requests, row.train_median, row.request_median) == (len(a), len(b), np.median(a), np.median(b))
        assert row["shift"] == pytest.approx(gap)


def by_hand(arrivals: list[tuple[int, datetime]]) -> dict:
    hours, latest = {}, None
    for _, received in sorted(arrivals):
        delay = max(0.0, (latest - received).total_seconds()) if latest else 0.0
        latest = max(latest or received, received)
        n, late, most = hours.get(start := received.replace(minute=0, second=0, microsecond=0), (0, 0, 0.0))
        hours[start] = n + 1, late + (delay > 0), max(most, delay)
    return hours


def test_late_arrivals_equal_a_walk_in_order_of_delivery(spark):
    noon = datetime(2024, 3, 31, 10)
    received = [noon + timedelta(minutes=m) for m in (0, 5, 2, 5)]
    requests = spark.createDataFrame(list(enumerate(received)) + [(2, received[2]), (9, noon)], "request_id long, received_at timestamp")
    deliveries = spark.createDataFrame([(10, 0), (11, 1), (12, 2), (13, 3), (99, 0), (98, 2), (1, 77)], "delivery_no long, request_id long")
    assert [tuple(r)[1:] for r in late_arrivals(requests, deliveries).collect()] == [(4, 1, 180.0)]
    folder = tables("sf0.01")
    log = spark.read.parquet(f"{folder}/request_deliveries.parquet").groupBy("request_id").min("delivery_no")
    rows = serving.requests(spark, folder).dropDuplicates(["request_id"]).join(log, "request_id").select("min(delivery_no)", "received_at")
    got = {r.hour_start: tuple(r)[1:] for r in serving.stream_late_arrivals(spark, folder).collect()}
    assert got == by_hand([tuple(r) for r in rows.collect()])


def best_f1(rows: pd.DataFrame) -> tuple[float, float]:
    """The lowest threshold with the highest rounded f1, and that f1."""
    found = []
    for k in range(10, 90):
        flagged, fraud = rows.fraud_probability >= k / 100, rows.label == 1
        whole = 2 * (flagged & fraud).sum() + (flagged & ~fraud).sum() + (~flagged & fraud).sum()
        found.append((-np.floor((2 * (flagged & fraud).sum() / whole if whole else 0) * 1e4 + 0.5) / 1e4, k / 100))
    return min(found)[1], -min(found)[0]


@pytest.mark.parametrize("scale", FOLDERS)
def test_cross_fitted_thresholds_equal_a_loop_over_folds(spark, scale):
    folder = tables(scale)
    scores = evaluation.holdout(spark, folder).toPandas()
    scores["fold"] = [int(hashlib.md5(f"42:fold:{t}".encode()).hexdigest()[:8], 16) % 5 for t in scores.txn_id]
    expected = {}
    for model, rows in scores.groupby("model_name"):
        counts, used = np.zeros(3, int), []
        for fold, own in rows.groupby("fold"):
            used.append(best_f1(rows[rows.fold != fold])[0])
            flagged, fraud = own.fraud_probability >= used[-1], own.label == 1
            counts += [(flagged & fraud).sum(), (flagged & ~fraud).sum(), (~flagged & fraud).sum()]
        expected[model] = (*counts.tolist(), min(used), max(used), best_f1(rows)[1])
    columns = ["tp", "fp", "fn", "min_threshold", "max_threshold", "tuned_f1"]
    assert {r.model_name: tuple(r[c] for c in columns) for r in evaluation.cross_fitted_threshold(spark, folder).collect()} == expected


@pytest.mark.parametrize("scale", FOLDERS)
def test_costs_equal_a_loop_over_thresholds(spark, scale):
    folder = tables(scale)
    scores = evaluation.holdout(spark, folder).dropDuplicates(["score_id"]).toPandas()
    amounts = preparation.raw_transactions(spark, folder).select("txn_id", "Amount").toPandas().set_index("txn_id").Amount
    scores["amount"] = scores.txn_id.map(amounts)
    got = {(r.model_name, r.threshold): tuple(r)[2:] for r in evaluation.threshold_cost_curve(spark, folder).collect()}
    assert len(got) == 80 * scores.model_name.nunique()
    for model, rows in scores.groupby("model_name"):
        for k in (10, 29, 50, 89):
            flagged = rows.fraud_probability >= k / 100
            missed = rows[~flagged & (rows.label == 1)].amount
            priced = missed[np.isfinite(missed) & (missed >= 0)]
            loss = priced.sum() + 5 * flagged.sum()
            expected = (flagged.sum(), len(missed), len(missed) - len(priced), priced.sum(), loss, loss / len(rows))
            assert got[model, k / 100] == pytest.approx(expected)


def test_contributions_add_up_to_the_score(spark):
    folder = tables("sf0.01")
    model = active_artifact(serving.artifacts(spark, folder))
    rows = serving.explain_flagged(spark, folder).toPandas()
    flagged = {r.txn_id: r.fraud_probability for r in serving.flagged_transactions(spark, folder).collect()}
    assert set(rows.txn_id) == set(flagged) and flagged
    for txn_id, own in rows.groupby("txn_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 31)) and set(own.feature) == set(model.feature_names)
        assert own[["contribution", "feature"]].values.tolist() == sorted(own[["contribution", "feature"]].values.tolist(), key=lambda x: (-x[0], x[1]))
        assert 1 / (1 + np.exp(-model.intercept - own.contribution.sum())) == pytest.approx(flagged[txn_id], abs=1e-4)


def test_candidates_are_compared_with_the_active_model(spark):
    folder = tables("sf0.01")
    saved = serving.artifacts(spark, folder)
    candidates = {m.model_id: m for m in linear_artifacts(saved.where("status = 'candidate'"))}
    active, rows = active_artifact(saved), serving.accepted_once(spark, folder)
    expected = set()
    for model_id, model in candidates.items():
        for request_id, p, q in rows.select("request_id", active.probability(), model.probability()).collect():
            if p >= active.threshold or q >= model.threshold:
                expected.add((model_id, request_id, p >= active.threshold, q >= model.threshold))
    assert expected and {tuple(r)[:4] for r in serving.shadow_score_candidates(spark, folder).collect()} == expected
    assert serving.compare_flags(rows, active, [], "request_id").isEmpty()
