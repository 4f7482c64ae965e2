"""The hourly counts of a stream that stops, resumes, and delivers late and again."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cardsentry.operators.scoring import active_artifact
from cardsentry.plans.serving import scoring_monitor
from cardsentry.sources.tables import read_requests, table_path
from cardsentry.streaming import scoring_monitor as monitor
from tests.conftest import tables


def test_counts_survive_a_stop_late_requests_and_late_redeliveries(spark, tmp_path):
    folder = tables("sf0.001")
    requests = read_requests(spark, table_path(folder, "score_requests"))
    artifacts = table_path(folder, "model_artifacts")
    source, paths = str(tmp_path / "landing"), (artifacts, str(tmp_path / "hours"), str(tmp_path / "checkpoint"))
    earliest = requests.agg(F.min("received_at")).first()[0]
    late = requests.limit(1).withColumns({"request_id": F.lit(-1).cast("long"), "received_at": F.lit(earliest - timedelta(days=30))})

    def deliver(rows) -> dict:
        rows.coalesce(1).write.mode("append").parquet(source)
        monitor.start(spark, source, *paths).awaitTermination()
        return {row.hour_start: tuple(row) for row in monitor.hours_so_far(spark, paths[1]).collect()}

    first = deliver(requests.where("request_id % 2 = 0"))
    assert sum(row[1] for row in first.values()) == requests.where("request_id % 2 = 0").select("request_id").distinct().count()
    deliver(requests.where("request_id % 2 = 1"))
    # Weeks after the others: a request never seen, and one delivered again.
    got = deliver(late.union(requests.where("request_id % 2 = 0").limit(5)))
    expected = monitor.hourly_health(requests.union(late), active_artifact(spark.read.parquet(artifacts))).collect()
    assert got == {row.hour_start: tuple(row) for row in expected}
    assert (earliest - timedelta(days=30)).replace(minute=0, second=0, microsecond=0) in got
    assert all(row[2] + sum(row[4:]) == row[1] for row in got.values())


def test_monitor_of_all_requests(spark):
    hours = scoring_monitor(spark, tables("sf0.001")).collect()
    requests = read_requests(spark, table_path(tables("sf0.001"), "score_requests"))
    assert sum(row.n_requests for row in hours) == requests.select("request_id").distinct().count()
    assert all(isinstance(row.hour_start, datetime) and row.hour_start.minute == 0 for row in hours)


def test_hours_are_counted_by_all_tasks(spark, tmp_path):
    folder = tables("sf0.001")
    paths = (table_path(folder, name) for name in ("score_requests", "model_artifacts"))
    query = monitor.start(spark, *paths, str(tmp_path / "hours"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = {stage: tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds}
    assert list(tasks.values()).count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2  # ids seen, then hours
