"""Scoring job: raw transactions to decisions, with the model, scaler and threshold that jobs saved.

    python -m cardsentry.jobs.score --model /shared/models/best --input card_txns.parquet --output /shared/scored

Everything is read from the model's folder, whichever of the three types the model has; a missing
part ends the job before any row is read. Writes ``scores``, a row for each input row, and
``quarantine``, the invalid rows with their reasons.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import hour_from_time
from cardsentry.jobs.tune import read_metadata
from cardsentry.operators import models as mdl
from cardsentry.operators.features import RobustScalerModel
from cardsentry.operators.scoring import DEFAULT_THRESHOLD, ArtifactError, decision_columns
from cardsentry.operators.validation import quarantine_transactions, validate_transactions
from cardsentry.sources.schemas import KEY
from cardsentry.sources.tables import read_transactions


@dataclass(frozen=True)
class SavedModel:
    """A trained model with what its inputs and its decisions need."""

    name: str
    features: list[str]
    model: Model
    scaler: RobustScalerModel
    threshold: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModel:
        """Everything under ``model_dir``; a model that was never tuned decides at 0.5."""
        try:
            name, features, model = mdl.load(spark, model_dir)
            scaler = RobustScalerModel.load(spark, os.path.join(model_dir, "scaler"))
            record = read_metadata(spark, os.path.join(model_dir, "metadata")).first()
        except PySparkException as error:
            raise ArtifactError(f"the saved model in {model_dir} is incomplete: {error}") from error
        if record is None:
            raise ArtifactError(f"the metadata record in {model_dir} is empty")
        threshold = record["best_threshold"]
        return cls(name, features, model, scaler, DEFAULT_THRESHOLD if threshold is None else threshold)

    def score(self, checked: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the decision columns for validated rows; NULL decisions where ``valid`` is false.

        Works on batches and streams alike.
        """
        rows = self.scaler.transform(checked.withColumn("Hour", hour_from_time(F.col("Time"))))
        inputs = [F.when(F.col("valid"), F.col(f)).otherwise(0.0).alias(f) for f in self.features]
        scored = self.model.transform(mdl.assemble(rows.select(*keep, *inputs), self.features))
        p = F.when(F.col("valid"), vector_to_array("probability")[1])
        columns = decision_columns(F.col("p"), self.threshold)
        return scored.select(*keep, p.alias("p")).select(*keep, *[c.alias(name) for name, c in columns.items()])


def run(spark: SparkSession, model_dir: str, input_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Score the transactions at ``input_path`` and return the written scores."""
    saved = SavedModel.load(spark, model_dir)
    checked = validate_transactions(read_transactions(spark, input_path, fmt))
    quarantine_transactions(checked).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    name = F.when(F.col("valid"), F.lit(saved.name)).alias("model_name")
    scores = os.path.join(out_dir, "scores")
    saved.score(checked, [KEY, "valid"]).select("*", name).write.mode("overwrite").parquet(scores)
    return spark.read.parquet(scores)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--model", required=True, help="folder of the saved best model")
    parser.add_argument("--input", required=True, help="raw transactions (Parquet or headered CSV)")
    parser.add_argument("--output", required=True, help="output folder, shared by all executors")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry-score").getOrCreate()
    run(spark, args.model, args.input, args.output, args.format).groupBy("valid", "is_fraud", "risk_level").count().show()


if __name__ == "__main__":
    main()
