"""Preparation job: raw transactions to a scaled test set, a balanced train set and a scaler.

    python -m cardsentry.jobs.prepare --input card_txns.parquet --output /shared/prepared

Writes under ``--output``: ``quarantine`` (invalid rows with reasons), ``train`` and ``test``
(scaled features, Class last), ``scaler`` (fitted centres and scales) and ``balance`` (class
counts per split and before and after oversampling). Earlier output is replaced.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import profile
from cardsentry.operators.validation import quarantine_transactions, validate_transactions
from cardsentry.plans.preparation import prepare_frames, write_split_tables
from cardsentry.sources.tables import read_transactions


@dataclass
class PrepareResult:
    paths: dict[str, str]
    scaler_path: str
    quarantine_path: str
    balance_path: str


def run(spark: SparkSession, input_path: str, out_dir: str, fmt: str = "parquet") -> PrepareResult:
    """Run the whole preparation on ``input_path`` and write everything under ``out_dir``."""
    raw = read_transactions(spark, input_path, fmt)
    quarantine = os.path.join(out_dir, "quarantine")
    quarantine_transactions(validate_transactions(raw)).write.mode("overwrite").parquet(quarantine)
    prepared = prepare_frames(spark, raw)
    paths = write_split_tables(prepared.output, out_dir)
    scaler_path = os.path.join(out_dir, "scaler")
    prepared.scaler.save(spark, scaler_path)
    train_before = prepared.scaled.filter(F.col("split") == "train")
    split_balance = profile.split_class_balance(prepared.split).select(
        F.lit("split").alias("report"), F.col("split").alias("part"), "n_rows", "fraud_count", "legitimate_count", "fraud_rate_pct"
    )
    stages = profile.stage_balance(train_before, "before").unionByName(
        profile.stage_balance(spark.read.parquet(paths["train"]), "after")
    ).select(
        F.lit("oversampling").alias("report"), F.col("stage").alias("part"),
        (F.col("legitimate_count") + F.col("fraud_count")).alias("n_rows"), "fraud_count", "legitimate_count", "fraud_rate_pct",
    )
    balance_path = os.path.join(out_dir, "balance")
    split_balance.unionByName(stages).coalesce(1).write.mode("overwrite").parquet(balance_path)
    return PrepareResult(paths, scaler_path, quarantine, balance_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="raw transactions (Parquet file/folder or headered CSV)")
    parser.add_argument("--output", required=True, help="output folder, shared by all executors")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry-prepare").getOrCreate()
    result = run(spark, args.input, args.output, args.format)
    spark.read.parquet(result.balance_path).show(truncate=False)


if __name__ == "__main__":
    main()
