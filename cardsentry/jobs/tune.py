"""Tuning job: sweep decision thresholds for the best model and record the chosen one.

    python -m cardsentry.jobs.tune --model /shared/models/best --test /shared/prepared/test

Scores the test set once with the saved best model, writes the 80-row sweep table and rewrites
the model's metadata record with ``best_threshold`` and ``tuned_metrics``, keeping its name and
hold-out metrics. ``tune_scored`` does the same from already scored rows of several models.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import metrics
from cardsentry.operators import models as mdl
from cardsentry.sources.schemas import SPLIT_SCHEMA
from cardsentry.sources.storage import ensure_checkpoint_dir
from cardsentry.sources.tables import read_checked

MODEL = "model_name"
METADATA_SCHEMA = (
    "model_name string, metrics struct<f1: double, precision: double, recall: double, roc_auc: double>, "
    "feature_names array<string>, best_threshold double, "
    "tuned_metrics struct<f1: double, precision: double, recall: double>"
)


@dataclass
class TuneResult:
    best: DataFrame
    metadata: DataFrame
    sweep_path: str
    metadata_path: str


def metadata_record(comparison_row, feature_names, best_row=None) -> tuple:
    """One metadata record: name, hold-out metrics and, once tuned, threshold and tuned metrics."""
    hold = (comparison_row["f1"], comparison_row["precision"], comparison_row["recall"], comparison_row["roc_auc"])
    if best_row is None:
        return (comparison_row[MODEL], hold, feature_names, None, None)
    tuned = (best_row["f1"], best_row["precision"], best_row["recall"])
    return (comparison_row[MODEL], hold, feature_names, float(best_row["threshold"]), tuned)


def write_metadata(spark: SparkSession, record: tuple, path: str) -> DataFrame:
    """Write the record as one JSON document (a single-line JSON file) and read it back."""
    spark.createDataFrame([record], METADATA_SCHEMA).coalesce(1).write.mode("overwrite").json(path)
    return read_metadata(spark, path)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METADATA_SCHEMA).json(path)


def tune_scored(spark: SparkSession, scored: DataFrame, out_dir: str, saved: Row | None = None) -> TuneResult:
    """Sweep the thresholds of the best model and record the one with the highest F1.

    ``saved`` is the metadata record of the only model in ``scored``; all but its threshold and tuned
    metrics stays as it is. Without it, the best model of ``scored`` (by rounded F1 at 0.5) is taken.
    """
    if saved is None:
        comparison = metrics.model_comparison(scored, MODEL)
        best_model = metrics.pick_best(comparison, MODEL).first()[MODEL]
        hold = comparison.filter(F.col(MODEL) == best_model).first()
        names = [f.name for f in SPLIT_SCHEMA.fields if f.name not in ("txn_id", "synthetic", "Class")]
    else:
        best_model, names = saved[MODEL], saved["feature_names"]
        hold = {MODEL: best_model, **saved["metrics"].asDict()}
    mine = scored.filter(F.col(MODEL) == best_model)
    sweep = metrics.threshold_sweep(mine, [MODEL])
    sweep_path = os.path.join(out_dir, "threshold_sweep")
    sweep.coalesce(1).write.mode("overwrite").parquet(sweep_path)
    sweep = spark.read.parquet(sweep_path)
    best = metrics.best_threshold(sweep, [MODEL]).first()
    meta_path = os.path.join(out_dir, "metadata")
    metadata = write_metadata(spark, metadata_record(hold, names, best), meta_path).select(
        MODEL, "metrics", "best_threshold", "tuned_metrics"
    )
    best_df = spark.createDataFrame(
        [(best_model, float(best["threshold"]), best["f1"], best["precision"], best["recall"])],
        "model_name string, best_threshold double, f1 double, precision double, recall double",
    )
    return TuneResult(best_df, metadata, sweep_path, meta_path)


def run(spark: SparkSession, model_dir: str, test_path: str) -> TuneResult:
    """Score the test set once with the saved model in ``model_dir`` and tune its threshold there."""
    name, _, model = mdl.load(spark, model_dir)
    saved = read_metadata(spark, os.path.join(model_dir, "metadata")).first()
    test = read_checked(spark, test_path, SPLIT_SCHEMA, what="test split")
    ensure_checkpoint_dir(spark)
    scored = mdl.predict(model, test).withColumn(MODEL, F.lit(name)).checkpoint()
    return tune_scored(spark, scored, model_dir, saved)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--model", required=True, help="folder of the saved best model")
    parser.add_argument("--test", required=True, help="test table written by the preparation job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry-tune").getOrCreate()
    run(spark, args.model, args.test).best.show(truncate=False)


if __name__ == "__main__":
    main()
