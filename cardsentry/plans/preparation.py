"""Training-data preparation over a folder of tables: the chain every training query shares.

``card_txns`` -> validation -> hour of day -> exact stratified split -> robust scaling fitted on
train rows -> SMOTE on train rows. Each query function takes ``(spark, tables_dir)`` and
returns a DataFrame; steps that write (quarantine, splits, scaler) write under a fresh run
folder of the session's shared work folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import features as feat
from cardsentry.operators import sampling, smote
from cardsentry.operators.validation import quarantine_transactions, valid_transactions, validate_transactions as check_rows
from cardsentry.sources.schemas import FEATURES, KEY, LABEL, SPLIT_SCHEMA
from cardsentry.sources.storage import ensure_checkpoint_dir, run_dir
from cardsentry.sources.tables import read_checked, read_transactions as read_raw, table_path

TRANSACTIONS = "card_txns"


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, TRANSACTIONS))


def valid_with_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions with ``Hour`` in place of ``Time``."""
    return feat.hour_of_day(valid_transactions(raw_transactions(spark, tables_dir)))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared work folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Prepared:
    """The stages of one preparation run."""

    split: DataFrame
    scaler: feat.RobustScalerModel
    scaled: DataFrame
    neighbors: DataFrame | None
    resampled: DataFrame
    output: DataFrame


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with Hour and ``split``."""
    return sampling.stratified_split(valid_with_hour(spark, tables_dir))


def prepare_frames(spark: SparkSession, raw: DataFrame) -> Prepared:
    """Run the preparation chain on raw transactions (validation included)."""
    valid = feat.hour_of_day(valid_transactions(raw))
    split = sampling.stratified_split(valid)
    scaler = feat.fit_robust_scaler(split.filter(F.col("split") == "train"))
    scaled = materialize(scaler.transform(split).select(KEY, "split", *FEATURES, LABEL))
    train = scaled.filter(F.col("split") == "train")
    minority = train.filter(F.col(LABEL) == 1)
    counts = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    neighbors = None
    if counts.get(1, 0) < counts.get(0, 0):
        neighbors = materialize(smote.smote_neighbors(minority))
    resampled = smote.smote_resample(spark, train, neighbors=neighbors)
    test = scaled.filter(F.col("split") == "test").select(KEY, *FEATURES, LABEL).withColumn("synthetic", F.lit(False))
    output = resampled.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    output = output.select("split", KEY, *FEATURES, LABEL, "synthetic")
    return Prepared(split, scaler, scaled, neighbors, resampled, output)


def write_split_tables(prepared: DataFrame, out_dir: str) -> dict[str, str]:
    """Write 'train' and 'test' rows as two Parquet tables with Class last, replacing earlier output."""
    paths = {}
    for name in ("train", "test"):
        path = os.path.join(out_dir, name)
        rows = prepared.filter(F.col("split") == name).select(*[f.name for f in SPLIT_SCHEMA.fields])
        rows.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_split_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Both saved tables, schema checked by name, with ``split`` telling their origin."""
    parts = [read_checked(spark, p, SPLIT_SCHEMA, what=f"{n} split").withColumn("split", F.lit(n)) for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- query functions: (spark, tables_dir) -> DataFrame --------------------------------------


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw labelled transactions, schema checked by column name, values unchanged."""
    return raw_transactions(spark, tables_dir)


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, valid, errors`` per raw row; invalid rows are also written to a quarantine table."""
    checked = check_rows(raw_transactions(spark, tables_dir))
    quarantine_transactions(checked).write.mode("overwrite").parquet(os.path.join(run_dir(spark, "quarantine"), "transactions"))
    return checked.select(KEY, "valid", "errors")


def derive_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, copies, dup_ordinal, row_key`` treating the raw rows as keyless content."""
    return sampling.derive_row_ids(raw_transactions(spark, tables_dir), keep=[KEY])


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with ``Hour`` replacing ``Time`` (NULL Hour for a non-finite Time)."""
    return feat.hour_of_day(raw_transactions(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, features, label`` for valid rows, features in the fixed order, unscaled."""
    return feat.select_features(valid_with_hour(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, split`` for every valid row: exact, seeded 80/20 per class."""
    return sampling.stratified_split(valid_with_hour(spark, tables_dir)).select(KEY, LABEL, "split")


def leaked_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows that stand feature for feature in the training rows, and how often: they flatter every model."""
    return sampling.leaked_test_rows(split_rows(spark, tables_dir), FEATURES)


def robust_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and interquartile range of Amount and Hour on train rows; saved for scoring."""
    split = split_rows(spark, tables_dir)
    scaler = feat.fit_robust_scaler(split.filter(F.col("split") == "train"))
    scaler.save(spark, os.path.join(run_dir(spark, "scaler"), "scaler"))
    return scaler.to_frame(spark)


def approx_robust_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same quartiles within 0.0002 in rank, from a bounded-memory sketch."""
    split = split_rows(spark, tables_dir)
    return feat.fit_approx_robust_scaler(split.filter(F.col("split") == "train")).to_frame(spark)


def robust_scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row with Amount and Hour scaled by the train-fitted scaler."""
    split = split_rows(spark, tables_dir)
    scaler = feat.fit_robust_scaler(split.filter(F.col("split") == "train"))
    return scaler.transform(split).select(KEY, "split", *FEATURES, LABEL)


def scaled_train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(scaled train rows, their fraud rows), materialised."""
    split = split_rows(spark, tables_dir)
    scaler = feat.fit_robust_scaler(split.filter(F.col("split") == "train"))
    train = materialize(scaler.transform(split.filter(F.col("split") == "train")).select(KEY, *FEATURES, LABEL))
    return train, train.filter(F.col(LABEL) == 1)


def smote_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other training frauds of each training fraud, exact."""
    _, minority = scaled_train(spark, tables_dir)
    return smote.smote_neighbors(minority)


def approx_smote_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest other training frauds, linear in the number of frauds."""
    _, minority = scaled_train(spark, tables_dir)
    return smote.approx_smote_neighbors(minority)


def smote_synthesize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The synthetic fraud rows that balance the training set."""
    train, minority = scaled_train(spark, tables_dir)
    counts = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_new = counts.get(0, 0) - counts.get(1, 0)
    if n_new <= 0:
        return smote.synthesize(spark, minority, None, 0)
    return smote.synthesize(spark, minority, smote.smote_neighbors(minority), n_new)


def smote_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled train rows plus synthetic frauds: the balanced training set."""
    train, _ = scaled_train(spark, tables_dir)
    return smote.smote_resample(spark, train)


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation job on ``card_txns``; returns the rows it wrote (train and test)."""
    from cardsentry.jobs.prepare import run

    result = run(spark, table_path(tables_dir, TRANSACTIONS), run_dir(spark, "prepare"))
    return read_split_tables(spark, result.paths).select("split", KEY, *FEATURES, LABEL, "synthetic")


def write_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows written as the train and test tables and read back."""
    prepared = prepare_frames(spark, raw_transactions(spark, tables_dir)).output
    paths = write_split_tables(prepared, os.path.join(run_dir(spark, "splits"), "splits"))
    return read_split_tables(spark, paths).select("split", KEY, *FEATURES, LABEL, "synthetic")


def read_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved train and test tables read back as ``split, txn_id, features, label, synthetic``."""
    prepared = prepare_frames(spark, raw_transactions(spark, tables_dir)).output
    paths = write_split_tables(prepared, os.path.join(run_dir(spark, "splits"), "splits"))
    back = read_split_tables(spark, paths)
    return back.select("split", KEY, feat.feature_array().alias("features"), F.col(LABEL).alias("label"), "synthetic")
