"""Profile of labelled transactions: shape, class balance, amounts, correlations, hourly rates.

Every statistic is a single grouped aggregate over the valid rows, so a profile of any size
costs one or two scans and returns a handful of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import r2, r4
from cardsentry.sources.schemas import FEATURES, LABEL, RAW_RECORD

TOP_N = 5


def dataset_shape(raw: DataFrame) -> DataFrame:
    """``n_rows`` (every row) and ``n_columns`` of the raw record (Time, V1..V28, Amount, Class)."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn("n_columns", F.lit(len(RAW_RECORD)))


def _rate_pct(frauds, rows):
    return F.when(rows > 0, r4(F.lit(100.0) * frauds.cast("double") / rows.cast("double")))


def class_balance(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``total_transactions, fraud_count, legitimate_count, fraud_rate_pct`` (r4) per group."""
    agg = valid.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("fraud_count"),
        F.count_if(F.col(LABEL) == 0).cast("bigint").alias("legitimate_count"),
    )
    return agg.withColumn("fraud_rate_pct", _rate_pct(F.col("fraud_count"), F.col("total_transactions")))


def amount_by_class(valid: DataFrame) -> DataFrame:
    """``Class, n_rows, avg_amount`` (mean rounded half up to cents) for each class present."""
    return valid.groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), r2(F.avg("Amount")).alias("avg_amount")
    )


def _correlation_aggs(features: Sequence[str]) -> list:
    y = F.col(LABEL).cast("double")
    aggs = [F.stddev_samp(y).alias("__sy")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.covar_samp(x, y).alias(f"__cov_{f}"), F.stddev_samp(x).alias(f"__sx_{f}")]
    return aggs


def _correlation_cells(features: Sequence[str]):
    """Array of ``(correlation, feature)`` structs from the aggregates of ``_correlation_aggs``."""
    return F.array(
        *[
            F.struct(
                F.when(
                    (F.col(f"__sx_{f}") > 0) & (F.col("__sy") > 0),
                    F.try_divide(F.col(f"__cov_{f}"), F.col(f"__sx_{f}") * F.col("__sy")),
                ).alias("correlation"),
                F.lit(f).alias("feature"),
            )
            for f in features
        ]
    )


def feature_correlations(valid_with_hour: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of each feature with Class; NULL when either side has zero variance.

    One aggregate computes every covariance and standard deviation; ``try_divide`` turns the
    zero-variance case into NULL instead of an ANSI error.
    """
    wide = valid_with_hour.agg(*_correlation_aggs(features))
    return wide.select(F.inline(_correlation_cells(features))).select("feature", "correlation")


def _ranked_names(features: Sequence[str]):
    """Known correlations as ``(correlation, feature)`` structs sorted ascending by both."""
    return F.array_sort(F.filter(_correlation_cells(features), lambda c: c["correlation"].isNotNull()))


def top_correlated_features(valid_with_hour: DataFrame, n: int = TOP_N, features: Sequence[str] = FEATURES) -> DataFrame:
    """``side, rank, feature, correlation``: the n lowest ('negative') and n highest ('positive').

    NULL correlations are left out; order is ascending by (correlation, feature name), so the
    negative side ranks from the lowest up and the positive side from the highest down. All of
    it is computed from the one-row aggregate of ``feature_correlations``.
    """
    wide = valid_with_hour.agg(*_correlation_aggs(features))
    ranked = _ranked_names(features)
    k = F.least(F.size(ranked), F.lit(n))
    lowest = F.slice(ranked, F.lit(1), F.greatest(k, F.lit(1)))
    highest = F.reverse(F.slice(ranked, F.greatest(F.size(ranked) - k + 1, F.lit(1)), F.greatest(k, F.lit(1))))

    def side(name, cells):
        return F.transform(
            cells,
            lambda c, i: F.struct(
                F.lit(name).alias("side"), (i + 1).cast("int").alias("rank"), c["feature"].alias("feature"), c["correlation"].alias("correlation")
            ),
        )

    empty = F.slice(side("negative", lowest), F.lit(1), F.lit(0))
    rows = F.when(k > 0, F.concat(side("negative", lowest), side("positive", highest))).otherwise(empty)
    return wide.select(F.inline(rows))


def eda_summary(valid_with_hour: DataFrame, n: int = TOP_N, features: Sequence[str] = FEATURES) -> DataFrame:
    """The eight-field profile record from one aggregate over the valid rows.

    Balance and mean amounts per class as in ``class_balance`` and ``amount_by_class``; the top
    lists hold the n most negative and n most positive features, each in ascending order of
    correlation, so the most negative comes first and the most positive last.
    """
    is_fraud = F.col(LABEL) == 1
    wide = valid_with_hour.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.count_if(is_fraud).cast("bigint").alias("fraud_count"),
        F.count_if(F.col(LABEL) == 0).cast("bigint").alias("legitimate_count"),
        r2(F.avg(F.when(is_fraud, F.col("Amount")))).alias("avg_fraud_amount"),
        r2(F.avg(F.when(F.col(LABEL) == 0, F.col("Amount")))).alias("avg_legit_amount"),
        *_correlation_aggs(features),
    )
    names = F.transform(_ranked_names(features), lambda c: c["feature"])
    k = F.least(F.size(names), F.lit(n))
    return wide.select(
        "total_transactions",
        "fraud_count",
        "legitimate_count",
        _rate_pct(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
        "avg_fraud_amount",
        "avg_legit_amount",
        F.when(k > 0, F.slice(names, F.size(names) - k + 1, k)).otherwise(F.array().cast("array<string>")).alias("top_positive_features"),
        F.when(k > 0, F.slice(names, F.lit(1), k)).otherwise(F.array().cast("array<string>")).alias("top_negative_features"),
    )


def fraud_rate_by_hour(valid_with_hour: DataFrame) -> DataFrame:
    """``Hour, n_rows, fraud_count, fraud_rate_pct`` for each hour that has rows."""
    agg = valid_with_hour.groupBy("Hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("fraud_count"),
    )
    return agg.withColumn("fraud_rate_pct", _rate_pct(F.col("fraud_count"), F.col("n_rows")))


def split_class_balance(split: DataFrame) -> DataFrame:
    """``split, n_rows, fraud_count, legitimate_count, fraud_rate_pct`` per split."""
    b = class_balance(split, ["split"])
    return b.select(
        "split", F.col("total_transactions").alias("n_rows"), "fraud_count", "legitimate_count", "fraud_rate_pct"
    )


def stage_balance(df: DataFrame, stage: str) -> DataFrame:
    """``stage, legitimate_count, fraud_count, fraud_rate_pct`` of one training set."""
    agg = df.agg(
        F.count_if(F.col(LABEL) == 0).cast("bigint").alias("legitimate_count"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("fraud_count"),
    )
    rate = _rate_pct(F.col("fraud_count"), F.col("legitimate_count") + F.col("fraud_count"))
    return agg.select(F.lit(stage).alias("stage"), "legitimate_count", "fraud_count", rate.alias("fraud_rate_pct"))

