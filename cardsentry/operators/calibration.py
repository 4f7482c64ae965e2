"""Real chances of fraud behind a model's scores.

Training on balanced data inflates every score. Isotonic regression puts that right without changing
the order of the rows: of all non-decreasing functions of the score, it takes the one closest to the
labels. Equal scores are counted together first, so that only different ones are put in order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.storage import ensure_checkpoint_dir

SCORE, CALIBRATED = "fraud_probability", "calibrated_probability"


@dataclass(frozen=True)
class Calibration:
    """A fitted curve for each model name."""

    curves: dict[str, IsotonicRegressionModel]

    def transform(self, scored: DataFrame, model: str = "model_name") -> DataFrame:
        """Add ``calibrated_probability``; rows of models without a curve are left out."""
        parts = [curve.transform(scored.where(F.col(model) == name)) for name, curve in self.curves.items()]
        result = scored.withColumn(CALIBRATED, F.lit(None).cast("double")).limit(0)
        for part in parts:
            result = result.unionByName(part)
        return result

    def save(self, path: str) -> None:
        """Write every curve under ``path``, a new folder, and last of all the list of them."""
        spark = SparkSession.getActiveSession()
        for number, curve in enumerate(self.curves.values()):
            curve.save(os.path.join(path, str(number)))
        names = spark.createDataFrame(list(enumerate(self.curves)), "number int, model_name string")
        names.coalesce(1).write.parquet(os.path.join(path, "models"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        rows = spark.read.parquet(os.path.join(path, "models")).orderBy("number").collect()
        return cls({r["model_name"]: IsotonicRegressionModel.load(os.path.join(path, str(r["number"]))) for r in rows})


def fit_calibration(scored: DataFrame, model: str = "model_name", label: str = "label") -> Calibration:
    """Fit one curve for each model name in ``scored``; none if it is empty."""
    ensure_checkpoint_dir(scored.sparkSession)
    counts = scored.groupBy(model, SCORE).agg(F.avg((F.col(label) == 1).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows"))
    counts = counts.checkpoint()
    fitting = IsotonicRegression(featuresCol=SCORE, labelCol="rate", weightCol="rows", predictionCol=CALIBRATED)
    names = sorted(r[model] for r in counts.select(model).distinct().collect())
    return Calibration({name: fitting.fit(counts.where(F.col(model) == name)) for name in names})
