"""Training job: fit the declared models, compare them on the test set and save the best.

    python -m cardsentry.jobs.train --prepared /shared/prepared --output /shared/models

Reads the ``train`` and ``test`` tables of the preparation job, fits logistic regression,
random forest and boosted trees one at a time in that order, scores the test set once per
model, writes ``comparison`` (metrics and parameters, best F1 first) and saves the best model
under ``best`` with its scaler, feature order and a metadata record (name and hold-out metrics).
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.jobs.tune import metadata_record, write_metadata
from cardsentry.operators import metrics
from cardsentry.operators import models as mdl
from cardsentry.operators.features import RobustScalerModel
from cardsentry.sources.schemas import FEATURES, SPLIT_SCHEMA
from cardsentry.sources.storage import ensure_checkpoint_dir
from cardsentry.sources.tables import read_checked

MODEL = "model_name"


@dataclass
class TrainResult:
    comparison: DataFrame
    best_model: str
    model_dir: str
    metadata: DataFrame
    scored: DataFrame


def score_test(spec: mdl.ModelSpec, train: DataFrame, test: DataFrame, model=None) -> tuple:
    """Fit ``spec`` (unless a fitted ``model`` is given) and score the test rows once."""
    fitted = model if model is not None else mdl.fit(spec, mdl.training_frame(train))
    scored = mdl.predict(fitted, test).withColumn(MODEL, F.lit(spec.name))
    return fitted, scored


def run_frames(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    out_dir: str,
    specs: list[mdl.ModelSpec] | None = None,
    fitted: dict | None = None,
) -> TrainResult:
    """Fit, evaluate, compare and save; ``fitted`` may hold models already fitted on ``train``."""
    ensure_checkpoint_dir(spark)
    specs = specs or mdl.declared_models(train.count())
    fitted = dict(fitted or {})
    scored_parts, params = [], []
    for spec in specs:
        model, scored = score_test(spec, train, test, fitted.get(spec.name))
        fitted[spec.name] = model
        scored_parts.append(scored.checkpoint(eager=True))
        params.append((spec.name, {k: str(v) for k, v in spec.params.items()}))
    scored = scored_parts[0]
    for part in scored_parts[1:]:
        scored = scored.unionByName(part)
    comparison = metrics.model_comparison(scored, MODEL)
    param_rows = spark.createDataFrame(params, "model_name string, params map<string,string>")
    table = comparison.join(param_rows, MODEL).orderBy("position")
    comparison_path = os.path.join(out_dir, "comparison")
    table.coalesce(1).write.mode("overwrite").parquet(comparison_path)
    table = spark.read.parquet(comparison_path)
    best_name = metrics.pick_best(table, MODEL).first()[MODEL]
    model_dir = os.path.join(out_dir, "best")
    mdl.save(fitted[best_name], model_dir, best_name, list(FEATURES))
    hold = table.filter(F.col(MODEL) == best_name).first()
    metadata = write_metadata(spark, metadata_record(hold, list(FEATURES)), os.path.join(model_dir, "metadata"))
    return TrainResult(table, best_name, model_dir, metadata, scored)


def run(spark: SparkSession, prepared_dir: str, out_dir: str) -> TrainResult:
    """Train on ``{prepared_dir}/train``, evaluate on ``{prepared_dir}/test``, write under ``out_dir``."""
    train = read_checked(spark, os.path.join(prepared_dir, "train"), SPLIT_SCHEMA, what="train split")
    test = read_checked(spark, os.path.join(prepared_dir, "test"), SPLIT_SCHEMA, what="test split")
    scaler = RobustScalerModel.load(spark, os.path.join(prepared_dir, "scaler"))
    result = run_frames(spark, train, test, out_dir)
    scaler.save(spark, os.path.join(result.model_dir, "scaler"))
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--prepared", required=True, help="output folder of the preparation job")
    parser.add_argument("--output", required=True, help="folder for the comparison table and the best model")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry-train").getOrCreate()
    run(spark, args.prepared, args.output).comparison.show(truncate=False)


if __name__ == "__main__":
    main()
