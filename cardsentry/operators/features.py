"""Feature preparation: hour of day, the fixed feature vector and the robust scaler.

The scaler centres ``Amount`` and ``Hour`` on their train-set median and divides by the
interquartile range, with linearly interpolated quantiles (numpy's default rule). MLlib's own
``RobustScaler`` does not centre by default, does not interpolate and maps a zero range to 0, so
the fit picks the quartiles out of the ordered values and the transform is plain column arithmetic
with the fitted numbers as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import hour_from_time
from cardsentry.operators.ordering import exact_quantiles
from cardsentry.sources.schemas import FEATURES, KEY, LABEL

SCALED = ["Amount", "Hour"]
QUANTILES = [0.25, 0.5, 0.75]


def hour_of_day(df: DataFrame, time_col: str = "Time") -> DataFrame:
    """Replace ``Time`` by ``Hour``, ``trunc(Time / 3600) mod 24`` in 0..23, as the last column."""
    return df.withColumn("Hour", hour_from_time(F.col(time_col))).drop(time_col)


def feature_array(hour_col: str = "Hour") -> F.Column:
    """``[V1, ..., V28, Amount, Hour]`` as an array of doubles, in that order whatever the input order."""
    cols = FEATURES[:-1] + [hour_col]
    return F.array(*[F.col(c).cast("double") for c in cols])


def select_features(df: DataFrame) -> DataFrame:
    """``txn_id, features, label``: the 30 model features in fixed order, separated from the label."""
    return df.select(KEY, feature_array().alias("features"), F.col(LABEL).alias("label"))


@dataclass(frozen=True)
class RobustScale:
    """Fitted centre and scale of one feature."""

    feature: str
    q25: float
    center: float
    q75: float

    @property
    def scale(self) -> float:
        width = self.q75 - self.q25
        return 1.0 if width == 0 else width


@dataclass(frozen=True)
class RobustScalerModel:
    """Centres and scales of the scaled features, fitted on train rows only."""

    scales: tuple[RobustScale, ...]

    def get(self, feature: str) -> RobustScale:
        for s in self.scales:
            if s.feature == feature:
                return s
        raise KeyError(feature)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each scaled feature by ``(x - center) / scale``; other columns are unchanged."""
        return df.withColumns(
            {
                s.feature: (F.col(s.feature).cast("double") - F.lit(s.center)) / F.lit(s.scale)
                for s in self.scales
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``feature, q25, center, q75, scale``, one row per scaled feature."""
        rows = [(s.feature, s.q25, s.center, s.q75, s.scale) for s in self.scales]
        return spark.createDataFrame(rows, "feature string, q25 double, center double, q75 double, scale double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted numbers as a small Parquet table for the scoring side."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RobustScalerModel":
        rows = spark.read.parquet(path).collect()
        return cls(tuple(RobustScale(r["feature"], r["q25"], r["center"], r["q75"]) for r in rows))


def _fitted(quartiles: dict[str, list[float] | None]) -> RobustScalerModel:
    missing = [c for c, q in quartiles.items() if q is None or None in q]
    if missing:
        raise ValueError(f"cannot fit the scaler: no values for {', '.join(missing)}")
    return RobustScalerModel(tuple(RobustScale(c, *map(float, q)) for c, q in quartiles.items()))


def fit_robust_scaler(train: DataFrame, features: list[str] | None = None) -> RobustScalerModel:
    """Exact interpolated quartiles of each feature over the train rows (NULL and NaN ignored).

    Columns with a great many distinct values are put in order over all tasks.
    """
    return _fitted(exact_quantiles(train, features or SCALED, QUANTILES))


def fit_approx_robust_scaler(train: DataFrame, features: list[str] | None = None, rank_error: float = 0.0002) -> RobustScalerModel:
    """Quartiles within ``rank_error`` in rank (Greenwald-Khanna sketch), bounded memory per task."""
    cols = features or SCALED
    accuracy = int(round(1.0 / rank_error))
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    row = train.agg(*[F.percentile_approx(value(c), QUANTILES, accuracy).alias(c) for c in cols]).first()
    return _fitted({c: row[c] for c in cols})
