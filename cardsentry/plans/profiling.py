"""Profile queries over a folder of tables: shape, balance, amounts, correlations, hours, splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import profile
from cardsentry.operators import smote
from cardsentry.plans.preparation import raw_transactions, scaled_train, split_rows, valid_with_hour
from cardsentry.sources.storage import run_dir


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (all of them) and columns of the raw transaction record."""
    return profile.dataset_shape(raw_transactions(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds, legitimate rows and fraud rate in percent over valid rows."""
    return profile.class_balance(valid_with_hour(spark, tables_dir))


def amount_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per class over valid rows, rounded to cents."""
    return profile.amount_by_class(valid_with_hour(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each of the 30 features with the fraud label."""
    return profile.feature_correlations(valid_with_hour(spark, tables_dir))


def top_correlated_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most negatively and five most positively correlated features."""
    return profile.top_correlated_features(valid_with_hour(spark, tables_dir))


def eda_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-field profile record, also written as one JSON document."""
    record = profile.eda_summary(valid_with_hour(spark, tables_dir))
    path = os.path.join(run_dir(spark, "profile"), "eda_summary")
    record.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(record.schema).json(path)


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate for each hour of day."""
    return profile.fraud_rate_by_hour(valid_with_hour(spark, tables_dir))


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate of the train and test splits."""
    return profile.split_class_balance(split_rows(spark, tables_dir))


def smote_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of the training set before and after oversampling."""
    train, _ = scaled_train(spark, tables_dir)
    after = smote.smote_resample(spark, train)
    return profile.stage_balance(train, "before").unionByName(profile.stage_balance(after, "after"))


__all__ = [
    "amount_by_class",
    "class_balance",
    "dataset_shape",
    "eda_summary",
    "feature_correlations",
    "fraud_rate_by_hour",
    "smote_class_balance",
    "split_class_balance",
    "top_correlated_features",
]
