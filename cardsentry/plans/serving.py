"""Scoring queries over a folder of tables: saved linear models applied to transactions and requests.

The active model, its scaler and its threshold are read once from ``model_artifacts`` (a
bounded table) before any transaction row is read; scoring itself is one projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import hour_from_time, is_flagged
from cardsentry.operators import importance, metrics
from cardsentry.operators import validation as val
from cardsentry.operators.drift import feature_shift, late_arrivals
from cardsentry.operators.scoring import (
    active_artifact,
    compare_flags,
    decision_columns,
    explained,
    linear_artifacts,
    score_transactions,
)
from cardsentry.operators.validation import valid_transactions
from cardsentry.plans.preparation import materialize, raw_transactions, split_rows
from cardsentry.sources.schemas import COMPONENTS, FEATURES, KEY, LABEL
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import read_requests, table_path

ARTIFACTS = "model_artifacts"
REQUESTS = "score_requests"
DELIVERIES = "request_deliveries"


def artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, ARTIFACTS)
    return spark.read.parquet(path)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, REQUESTS))


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw transaction scored by the active model; invalid rows get NULL scores.

    The scored rows are written to a table and the invalid ones, with reasons, to a quarantine.
    """
    model = active_artifact(artifacts(spark, tables_dir))
    scored = score_transactions(raw_transactions(spark, tables_dir), model)
    out = run_dir(spark, "score")
    scored.drop("errors").write.mode("overwrite").parquet(os.path.join(out, "scores"))
    scored.filter(~F.col("valid")).select(KEY, "errors").write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "scores"))


def flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions the active model flags as fraud, with amount, probability and risk band."""
    model = active_artifact(artifacts(spark, tables_dir))
    scored = score_transactions(raw_transactions(spark, tables_dir), model, keep=("Amount",))
    return scored.filter(F.col("is_fraud")).select(KEY, "Amount", "fraud_probability", "risk_level", "threshold_used")


def evaluate_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved linear model version on the valid labelled rows, at its own threshold."""
    versions = linear_artifacts(artifacts(spark, tables_dir))
    valid = valid_transactions(raw_transactions(spark, tables_dir)).withColumn("Hour", hour_from_time(F.col("Time")))
    scores = F.array(
        *[
            F.struct(F.lit(a.model_id).alias("model_id"), a.probability().alias("p"), F.lit(a.threshold).alias("t"))
            for a in versions
        ]
    )
    # One row per (transaction, version), written once because the metrics read it several times.
    long = materialize(valid.select(F.col(LABEL).alias("label"), F.inline(scores)))
    counts = metrics.binary_metrics(long, ["model_id"], F.col("p") >= F.col("t"))
    auc = metrics.roc_auc(long, ["model_id"], "label", "p")
    info = spark.createDataFrame(
        [(a.model_id, a.model_name, a.version, a.threshold) for a in versions],
        "model_id bigint, model_name string, version int, threshold_used double",
    )
    return (
        F.broadcast(info)
        .join(counts, "model_id", "left")
        .join(auc, "model_id", "left")
        .select(
            "model_id", "model_name", "version", "threshold_used",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
            "precision", "recall", "f1", "roc_auc",
        )
    )


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw JSON request checked: typed fields for accepted ones, reasons for rejected ones."""
    return val.validate_requests(requests(spark, tables_dir)).drop("body")


def request_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests counted per reason, plus 'any' for all rejected requests."""
    return val.request_rejection_summary(val.validate_requests(requests(spark, tables_dir)))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of rejected requests with their original bodies and reasons; written as a table."""
    rejected = val.rejected_requests(val.validate_requests(requests(spark, tables_dir)))
    path = os.path.join(run_dir(spark, "quarantine"), "requests")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_features(checked: DataFrame, model) -> DataFrame:
    """``request_id, received_at, features`` for accepted requests, scaled with the model's scaler."""
    hour = hour_from_time(F.col("Time"))
    values = model.feature_values(F.col("Amount"), hour)
    vector = F.array(*[values[c] for c in COMPONENTS], values["Amount"], values["Hour"])
    return checked.filter(F.col("valid")).select("request_id", "received_at", vector.alias("features"))


def preprocess_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors ``[V1..V28, scaled Amount, scaled Hour]`` of accepted requests."""
    model = active_artifact(artifacts(spark, tables_dir))
    return request_features(val.validate_requests(requests(spark, tables_dir)), model)


def score_requests(checked: DataFrame, model) -> DataFrame:
    """Checked requests scored by ``model``: rejected ones keep NULL score columns."""
    hour = hour_from_time(F.col("Time"))
    p = F.when(F.col("valid"), model.probability(F.col("Amount"), hour))
    cols = decision_columns(F.col("__p"), model.threshold)
    return checked.withColumn("__p", p).select(
        "request_id", "received_at", "valid",
        cols["is_fraud"].alias("is_fraud"), cols["fraud_probability"].alias("fraud_probability"),
        cols["threshold_used"].alias("threshold_used"), cols["risk_level"].alias("risk_level"),
    )


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of ``score_requests`` read as a stream, after the stream has caught up."""
    from cardsentry.streaming.score_stream import run_available

    out = run_dir(spark, "stream")
    result = run_available(
        spark, table_path(tables_dir, REQUESTS), os.path.join(out, "scores"), os.path.join(out, "rejected"), os.path.join(out, "checkpoints"),
        artifacts_path=table_path(tables_dir, ARTIFACTS),
    )
    return result



def scoring_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, rejections, flagged ones and risk bands per hour, after the stream has caught up."""
    from cardsentry.streaming import scoring_monitor as monitor

    out = run_dir(spark, "monitor")
    hours = os.path.join(out, "hours")
    query = monitor.start(spark, table_path(tables_dir, REQUESTS), table_path(tables_dir, ARTIFACTS), hours, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return monitor.hours_so_far(spark, hours)


def explain_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why did the active model flag each transaction? Its features, ranked by how far they pushed towards fraud."""
    model = active_artifact(artifacts(spark, tables_dir))
    rows = valid_transactions(raw_transactions(spark, tables_dir)).withColumn("Hour", hour_from_time(F.col("Time")))
    return explained(rows.where(is_flagged(model.probability(), model.threshold)), model)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features does the active model rely on? How much worse it ranks frauds once one is shuffled."""
    rows = valid_transactions(raw_transactions(spark, tables_dir)).withColumn("Hour", hour_from_time(F.col("Time")))
    return importance.feature_importance(rows, active_artifact(artifacts(spark, tables_dir)))


def accepted_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests with ``Hour``, however often they were delivered."""
    checked = val.validate_requests(requests(spark, tables_dir).dropDuplicates(["request_id"]))
    return checked.where("valid").withColumn("Hour", hour_from_time(F.col("Time")))


def shadow_score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live requests that a candidate or the active model flags, and which of the two does."""
    saved = artifacts(spark, tables_dir)
    return compare_flags(accepted_once(spark, tables_dir), active_artifact(saved), linear_artifacts(saved.where("status = 'candidate'")), "request_id")


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far have the features of accepted requests moved away from those of the training rows?"""
    train = split_rows(spark, tables_dir).where("split = 'train'")
    return feature_shift(train, accepted_once(spark, tables_dir), FEATURES)


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests of each hour arrive after a later one, and how far behind: the size of a watermark."""
    return late_arrivals(requests(spark, tables_dir), spark.read.parquet(table_path(tables_dir, DELIVERIES)))
