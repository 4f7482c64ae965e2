"""The standalone jobs chained by path: prepare, then train, then tune."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardsentry.jobs import prepare, score, train, tune
from cardsentry.operators import models as mdl
from cardsentry.operators.features import RobustScalerModel
from cardsentry.operators.scoring import ArtifactError
from cardsentry.plans.training import prepared_sets
from cardsentry.sources.schemas import FEATURES, RAW_RECORD
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import read_transactions, table_path
from cardsentry.streaming.score_stream import run_available
from tests.conftest import tables


def test_prepare_train_tune_by_path(spark):
    out = tempfile.mkdtemp(prefix="jobs-test-")
    prepared = os.path.join(out, "prepared")
    result = prepare.run(spark, table_path(tables("sf0.001"), "card_txns"), prepared)
    train_rows = spark.read.parquet(result.paths["train"])
    assert train_rows.columns[-1] == "Class"
    counts = {r.Class: r["count"] for r in train_rows.groupBy("Class").count().collect()}
    assert counts[0] == counts[1]
    balance = {(r.report, r.part) for r in spark.read.parquet(result.balance_path).collect()}
    assert balance == {("split", "train"), ("split", "test"), ("oversampling", "before"), ("oversampling", "after")}
    assert spark.read.parquet(result.quarantine_path).filter(F.size("errors") == 0).count() == 0

    models = os.path.join(out, "models")
    trained = train.run(spark, prepared, models)
    table = trained.comparison.collect()
    assert [r.model_name for r in table] and table[0].position == 1
    assert all(r.params for r in table)
    meta = trained.metadata.first()
    assert meta.model_name == trained.best_model and meta.best_threshold is None

    tuned = tune.run(spark, trained.model_dir, result.paths["test"])
    best = tuned.best.first()
    assert best.model_name == trained.best_model and 0.1 <= best.best_threshold <= 0.89
    assert spark.read.parquet(tuned.sweep_path).count() == 80
    record = tuned.metadata.first()
    assert record.best_threshold == best.best_threshold and record.metrics.f1 == meta.metrics.f1

    name, features, model = mdl.load(spark, trained.model_dir)
    assert name == trained.best_model and len(features) == 30


def test_tuning_on_other_rows_keeps_the_saved_metrics_and_scoring_uses_them(spark):
    """A linear and a tree model: saved, tuned on the training rows, then used by path."""
    out, source = tempfile.mkdtemp(prefix="score-test-"), table_path(tables("sf0.001"), "card_txns")
    prepared = prepare.run(spark, source, os.path.join(out, "prepared"))
    rows, test = (spark.read.parquet(prepared.paths[name]) for name in ("train", "test"))
    scaler = RobustScalerModel.load(spark, prepared.scaler_path)
    for spec in (mdl.logistic_regression(rows.count(), max_iter=50), mdl.random_forest(num_trees=5, max_depth=4)):
        trained = train.run_frames(spark, rows, test, os.path.join(out, spec.name), [spec])
        with pytest.raises(ArtifactError):
            score.run(spark, trained.model_dir, source, os.path.join(out, "never"))
        scaler.save(spark, os.path.join(trained.model_dir, "scaler"))
        before = trained.metadata.first().metrics
        tuned = tune.run(spark, trained.model_dir, prepared.paths["train"]).metadata.first()
        assert tuned.metrics == before and tuned.tuned_metrics is not None

        scored = score.run(spark, trained.model_dir, source, os.path.join(out, spec.name, "scored"))
        raw = spark.read.parquet(source)
        assert scored.count() == raw.count()
        assert {r.threshold_used for r in scored.where("valid").select("threshold_used").distinct().collect()} == {tuned.best_threshold}
        assert scored.where("valid = (fraud_probability is null)").count() == 0
        _, _, model = mdl.load(spark, trained.model_dir)
        direct = {r.txn_id: r.fraud_probability for r in mdl.predict(model, test).collect()}
        by_id = {r.txn_id: r.fraud_probability for r in scored.where("valid").collect()}
        assert all(abs(by_id[k] - p) < 1e-4 for k, p in direct.items())

        paths = [os.path.join(out, spec.name, p) for p in ("stream", "rejected", "checkpoints")]
        streamed = run_available(spark, table_path(tables("sf0.001"), "score_requests"), *paths, model_dir=trained.model_dir)
        assert streamed.where("valid = (fraud_probability is null)").count() == 0 and streamed.where("valid").count() > 0


def test_keyless_csv_in_any_column_order_starts_the_preparation(spark):
    raw = read_transactions(spark, table_path(tables("sf0.001"), "card_txns")).drop("txn_id")
    out = tempfile.mkdtemp(prefix="csv-test-")
    keys = []
    for name, columns, files in (("a", RAW_RECORD, 1), ("b", RAW_RECORD[::-1], 3)):
        path = os.path.join(out, name)
        raw.select(columns).repartition(files).write.option("header", True).csv(path)
        read = read_transactions(spark, path, "csv")
        assert read.drop("txn_id").exceptAll(raw).isEmpty() and raw.exceptAll(read.drop("txn_id")).isEmpty()
        keys.append({r.txn_id for r in read.select("txn_id").collect()})
    assert keys[0] == keys[1] and len(keys[0]) == raw.count() and min(keys[0]) >= 0
    assert prepare.run(spark, os.path.join(out, "b"), os.path.join(out, "prepared"), "csv").paths


def test_queries_see_rows_that_replace_the_table(spark):
    folder = run_dir(spark, "replaced")
    path, counts = table_path(folder, "card_txns"), []
    for scale in ("sf0.001", "sf0.01"):
        spark.read.parquet(table_path(tables(scale), "card_txns")).write.mode("overwrite").parquet(path)
        _, test = prepared_sets(spark, folder)
        assert set(FEATURES) <= set(test.columns)
        counts.append(test.count())
    assert counts[1] > 5 * counts[0]
