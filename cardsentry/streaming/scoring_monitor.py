"""Hourly health of live scoring: requests, rejections, flagged ones and risk bands, as they arrive.

    python -m cardsentry.streaming.scoring_monitor --source /landing/requests \\
        --artifacts model_artifacts.parquet --hours /shared/hours --checkpoint /shared/monitor --continuous

The query remembers every request id it has seen, so a request counts once however late it is delivered
again, and it keeps the counts of all hours, so a late request still counts in its own. Each batch appends
the hours that it changed, numbered by the batch; ``hours_so_far`` reads the latest row of each. A
batch that runs again after a stop writes the same rows under the same number.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.metrics import RISK_BANDS
from cardsentry.operators.scoring import LinearArtifact, active_artifact
from cardsentry.operators.validation import validate_requests
from cardsentry.plans.serving import score_requests
from cardsentry.streaming.score_stream import request_stream

COUNTS = ["n_requests", "n_rejected", "n_flagged", *[f"n_{band.lower()}" for band in RISK_BANDS]]
HOURS = ", ".join(["hour_start timestamp", *[f"{name} long" for name in COUNTS], "batch long"])
# Keeps the ids on disk instead of in the executors' memory.
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_health(requests: DataFrame, model: LinearArtifact) -> DataFrame:
    """One row per hour (UTC) of ``received_at``, from a table or a stream; every ``request_id`` counts once."""
    scored = score_requests(validate_requests(requests.dropDuplicates(["request_id"])), model)
    counted = [F.lit(True), ~F.col("valid"), F.col("is_fraud"), *[F.col("risk_level") == band for band in RISK_BANDS]]
    hours = scored.groupBy(F.window("received_at", "1 hour").alias("hour"))  # hours of the epoch, in any time zone
    return hours.agg(*[F.count_if(c).alias(name) for c, name in zip(counted, COUNTS)]).select(F.col("hour.start").alias("hour_start"), *COUNTS)


def start(spark: SparkSession, source: str, artifacts_path: str, hours_path: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Start the monitor and return its ``StreamingQuery``; ``checkpoint`` is where a stopped one goes on."""
    model = active_artifact(spark.read.parquet(artifacts_path))
    spark.createDataFrame([], HOURS).write.mode("append").parquet(hours_path)  # readable before the first request

    def append(changed: DataFrame, batch: int) -> None:
        # One small file a batch. Only its rows move to one task; counting and state stay spread over all.
        changed.withColumn("batch", F.lit(batch).cast("long")).repartition(1).write.mode("append").parquet(hours_path)

    hours = hourly_health(request_stream(spark, source, max_files), model)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return hours.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def hours_so_far(spark: SparkSession, hours_path: str) -> DataFrame:
    """The latest counts of every hour."""
    latest = spark.read.schema(HOURS).parquet(hours_path).groupBy("hour_start").agg(F.max_by(F.struct(*COUNTS), "batch").alias("latest"))
    return latest.select("hour_start", "latest.*")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder that receives request Parquet files")
    parser.add_argument("--artifacts", required=True, help="model artifact table")
    parser.add_argument("--hours", required=True, help="folder of the hourly counts")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--max-files", type=int, help="files of a micro-batch at most, to take a backlog in steps")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("cardsentry-scoring-monitor")
    spark = builder.config("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK).getOrCreate()
    start(spark, args.source, args.artifacts, args.hours, args.checkpoint, not args.continuous, args.max_files).awaitTermination()


if __name__ == "__main__":
    main()
