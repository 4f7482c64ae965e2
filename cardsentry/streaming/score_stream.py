"""Structured Streaming scoring of raw JSON transactions as they arrive.

    python -m cardsentry.streaming.score_stream --source /landing/requests --artifacts model_artifacts.parquet \\
        --scores /shared/scores --rejected /shared/rejected --checkpoint /shared/checkpoints

The active model and its threshold are read once when the query starts and compiled into the
projection. Every request row is validated; a bad record becomes a rejected row and never
stops the query. Two file sinks with their own checkpoints receive all scored rows and the
rejected requests with reasons; file sinks commit each micro-batch exactly once, so a restart
from the checkpoints neither loses nor repeats output rows. The job is stateless: redelivered
and late requests are scored like any other.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from cardsentry.jobs.score import SavedModel
from cardsentry.operators import validation as val
from cardsentry.operators.scoring import active_artifact
from cardsentry.sources.schemas import REQUEST_SCHEMA


def request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The Parquet file ``source``, or all files of that folder, as a stream with the request schema."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):  # streams read folders only
        source, name = str(path.getParent()), path.getName()
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start(
    spark: SparkSession,
    source_dir: str,
    artifacts_path: str | None,
    scores_path: str,
    rejected_path: str,
    checkpoint_dir: str,
    model_dir: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start the scoring and quarantine queries; returns both ``StreamingQuery`` handles.

    The model is the one that the training job saved in ``model_dir``, or else the active row of the
    artifact table.
    """
    from cardsentry.plans.serving import score_requests

    checked = val.validate_requests(request_stream(spark, source_dir, max_files))
    if model_dir:
        scored = SavedModel.load(spark, model_dir).score(checked, ["request_id", "received_at", "valid"])
    else:
        scored = score_requests(checked, active_artifact(spark.read.parquet(artifacts_path)))
    rejected = val.rejected_requests(checked)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    queries = []
    for name, frame, path in (("scores", scored, scores_path), ("rejected", rejected, rejected_path)):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .outputMode("append")
            .trigger(**trigger)
        )
        queries.append(writer.start())
    return queries


def run_available(
    spark: SparkSession,
    source_dir: str,
    scores_path: str,
    rejected_path: str,
    checkpoint_dir: str,
    artifacts_path: str | None = None,
    model_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every request available now, then return the committed scores of the sink."""
    for q in start(spark, source_dir, artifacts_path, scores_path, rejected_path, checkpoint_dir, model_dir, True, max_files):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
    return spark.read.parquet(scores_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder that receives request Parquet files")
    model = parser.add_mutually_exclusive_group(required=True)
    model.add_argument("--artifacts", help="model artifact table")
    model.add_argument("--model", help="folder of the best model saved by the training job")
    parser.add_argument("--max-files", type=int, help="files of a micro-batch at most, to take a backlog in steps")
    parser.add_argument("--scores", required=True)
    parser.add_argument("--rejected", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry-score-stream").getOrCreate()
    queries = start(spark, args.source, args.artifacts, args.scores, args.rejected, args.checkpoint, args.model, not args.continuous, args.max_files)
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
