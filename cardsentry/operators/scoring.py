"""Scoring with a saved linear model: probability, decision and risk band.

The model, scaler and threshold are read once on the driver from the artifact table (a
bounded set of rows) and become literals of one projection, so scoring is a map over the input:
no join, no shuffle, no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import hour_from_time, is_flagged, r4, risk_level, sigmoid
from cardsentry.operators.validation import validate_transactions
from cardsentry.sources.schemas import COMPONENTS, KEY

DEFAULT_THRESHOLD = 0.5


class ArtifactError(RuntimeError):
    """The saved model artifacts are missing or inconsistent."""


@dataclass(frozen=True)
class LinearArtifact:
    """A saved logistic model with its scaler and tuned threshold."""

    model_id: int
    model_name: str
    version: int
    feature_names: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    amount_center: float
    amount_scale: float
    hour_center: float
    hour_scale: float
    best_threshold: float | None

    @property
    def threshold(self) -> float:
        return DEFAULT_THRESHOLD if self.best_threshold is None else float(self.best_threshold)

    @classmethod
    def from_row(cls, row) -> "LinearArtifact":
        names = tuple(row["feature_names"] or ())
        coefs = row["coefficients"]
        if coefs is None or row["intercept"] is None:
            raise ArtifactError(f"model {row['model_id']} ({row['model_name']}) has no linear coefficients")
        if len(coefs) != len(names):
            raise ArtifactError(f"model {row['model_id']}: {len(coefs)} coefficients for {len(names)} features")
        for name in ("amount_center", "amount_scale", "hour_center", "hour_scale"):
            if row[name] is None:
                raise ArtifactError(f"model {row['model_id']}: {name} is missing")
        if row["amount_scale"] == 0 or row["hour_scale"] == 0:
            raise ArtifactError(f"model {row['model_id']}: a scale of 0 cannot be applied")
        known = set(COMPONENTS) | {"Amount", "Hour"}
        unknown = [n for n in names if n not in known]
        if unknown:
            raise ArtifactError(f"model {row['model_id']}: unknown feature(s) {unknown}")
        threshold = row["best_threshold"]
        if threshold is not None and threshold != threshold:
            threshold = None
        return cls(
            int(row["model_id"]), row["model_name"], int(row["version"]), names, float(row["intercept"]),
            tuple(float(c) for c in coefs), float(row["amount_center"]), float(row["amount_scale"]),
            float(row["hour_center"]), float(row["hour_scale"]), threshold,
        )

    def feature_values(self, amount: Column, hour: Column) -> dict[str, Column]:
        """Model inputs by name: raw components, scaled Amount and scaled Hour."""
        values = {c: F.col(c) for c in COMPONENTS}
        values["Amount"] = (amount - F.lit(self.amount_center)) / F.lit(self.amount_scale)
        values["Hour"] = (hour.cast("double") - F.lit(self.hour_center)) / F.lit(self.hour_scale)
        return values

    def probability(self, amount: Column | None = None, hour: Column | None = None) -> Column:
        """``1 / (1 + exp(-z))`` with ``z = intercept + sum coefficients[j] * x[feature_names[j]]``."""
        values = self.feature_values(F.col("Amount") if amount is None else amount, F.col("Hour") if hour is None else hour)
        z = F.lit(self.intercept)
        for name, w in zip(self.feature_names, self.coefficients):
            z = z + F.lit(w) * values[name]
        return sigmoid(z)


def linear_artifacts(artifacts: DataFrame) -> list[LinearArtifact]:
    """Every artifact row with linear coefficients, in ``model_id`` order."""
    rows = artifacts.filter(F.col("coefficients").isNotNull()).orderBy("model_id").collect()
    return [LinearArtifact.from_row(r) for r in rows]


def active_artifact(artifacts: DataFrame) -> LinearArtifact:
    """The one row with status 'active'; an error when there is none or more than one."""
    rows = artifacts.filter(F.col("status") == "active").limit(2).collect()
    if len(rows) != 1:
        raise ArtifactError(f"expected exactly one active model, found {len(rows)}")
    return LinearArtifact.from_row(rows[0])


def decision_columns(p: Column, threshold: float) -> dict[str, Column]:
    """``is_fraud`` (``p >= threshold``), r4 ``fraud_probability``, ``threshold_used``, ``risk_level``."""
    return {
        "is_fraud": is_flagged(p, threshold),
        "fraud_probability": r4(p),
        "threshold_used": F.when(p.isNotNull(), F.lit(float(threshold))),
        "risk_level": risk_level(p),
    }


def score_transactions(raw: DataFrame, artifact: LinearArtifact, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score raw transactions: ``txn_id, valid, is_fraud, fraud_probability, threshold_used,
    risk_level, model_id``, the raw columns named in ``keep``, and ``errors``; invalid rows keep
    NULL scores."""
    checked = validate_transactions(raw).withColumn("Hour", hour_from_time(F.col("Time")))
    p = F.when(F.col("valid"), artifact.probability())
    cols = decision_columns(F.col("__p"), artifact.threshold)
    return checked.withColumn("__p", p).select(
        KEY,
        "valid",
        cols["is_fraud"].alias("is_fraud"),
        cols["fraud_probability"].alias("fraud_probability"),
        cols["threshold_used"].alias("threshold_used"),
        cols["risk_level"].alias("risk_level"),
        F.lit(artifact.model_id).alias("model_id"),
        *keep,
        "errors",
    )


def explained(flagged: DataFrame, artifact: LinearArtifact, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """One row per feature of each row: what it adds to the score before the sigmoid, ranked from the highest.

    Equal contributions rank by feature name. Each row explains itself, so nothing is shuffled.
    """
    values = artifact.feature_values(F.col("Amount"), F.col("Hour"))
    parts = [
        F.struct((-F.lit(w) * values[name]).alias("order"), F.lit(name).alias("feature"), (F.lit(w) * values[name]).alias("contribution"))
        for name, w in zip(artifact.feature_names, artifact.coefficients)
    ]
    ranked = flagged.select(*keep, F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part"))
    return ranked.select(*keep, "part.feature", "part.contribution", (F.col("place") + 1).cast("int").alias("rank"))


def compare_flags(rows: DataFrame, active: LinearArtifact, candidates: list[LinearArtifact], key: str) -> DataFrame:
    """Rows of ``rows`` (with ``Amount`` and ``Hour``) that the active model or a candidate flags, once for each candidate."""
    verdicts = [
        F.struct(F.lit(c.model_id).cast("long").alias("candidate_id"), c.probability().alias("p"), F.lit(c.threshold).alias("threshold")) for c in candidates
    ]
    verdicts = F.array(*verdicts) if verdicts else F.array().cast("array<struct<candidate_id: long, p: double, threshold: double>>")
    scored = rows.select(key, active.probability().alias("active_p"), F.explode(verdicts).alias("candidate"))
    active_flags, candidate_flags = is_flagged(F.col("active_p"), active.threshold), F.col("candidate.p") >= F.col("candidate.threshold")
    return scored.where(active_flags | candidate_flags).select(
        "candidate.candidate_id", key, active_flags.alias("active_flags"), candidate_flags.alias("candidate_flags"),
        r4("active_p").alias("active_probability"), r4("candidate.p").alias("candidate_probability"),
    )
