"""Request and transaction validation cases, and the streaming scorer against batch scoring."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import validation as val
from cardsentry.operators.scoring import active_artifact
from cardsentry.plans import serving
from cardsentry.plans.serving import score_requests
from cardsentry.sources.schemas import RAW_SCHEMA, REQUEST_FIELDS
from cardsentry.sources.tables import SchemaMismatchError, conform, read_requests, table_path
from cardsentry.streaming.score_stream import run_available
from tests.conftest import tables

# Made-up request bodies for the test, one per rule.
BASE = {f: 0.5 for f in REQUEST_FIELDS}


def body(**changes):
    data = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            data.pop(k)
        else:
            data[k] = v
    return json.dumps(data)


_DROP = object()

CASES = [
    (body(), set()),
    (body(Amount=0), set()),
    (body(Time=-7.5), set()),
    (body(Amount="1.5", V3="2e-3"), set()),
    (body(note="κιόσκι", channel="pos"), set()),
    (body(Amount=-0.01), {"negative_amount"}),
    (body(V2=_DROP), {"missing_field"}),
    (body(V2=None), {"missing_field"}),
    (body(V2=True), {"not_numeric"}),
    (body(V2="n/a"), {"not_numeric"}),
    (body(V2={"x": 1}), {"not_numeric"}),
    (body(Amount=_DROP, amount=3.0), {"missing_field"}),
    (body().replace('"V5": 0.5', '"V5": NaN'), {"not_finite"}),
    (body().replace('"V5": 0.5', '"V5": Infinity'), {"not_finite"}),
    (body().replace('"V5": 0.5', '"V5": 1e400'), {"not_finite"}),
    (body()[:-5], {"malformed"}),
    (body() + " trailing", {"malformed"}),
    (body() + " trailing}", {"malformed"}),
    (body() + body(), {"malformed"}),
    (body() + "{}", {"malformed"}),
    (body() + ", {}", {"malformed"}),
    (body() + '], [{"V1": 1}', {"malformed"}),
    ("", {"malformed"}),
    (None, {"malformed"}),
    ("[1, 2]", {"malformed"}),
]


def test_request_rules(spark):
    rows = [(i, None, b) for i, (b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    got = {r.request_id: r for r in val.validate_requests(df).collect()}
    for i, (_, reasons) in enumerate(CASES):
        r = got[i]
        assert {e.split(":")[0] for e in r.errors} == reasons, CASES[i][0]
        assert r.valid == (not reasons)
        assert (r.Amount is None) == bool(reasons)
    assert got[3].Amount == 1.5 and got[3].V3 == 0.002
    summary = {r.reason: r.n_requests for r in val.request_rejection_summary(val.validate_requests(df)).collect()}
    assert summary["any"] == sum(1 for _, r in CASES if r)


def test_transaction_rules(spark):
    ok = [1.0] * 30
    rows = [
        (1, 0.0, *ok[:28], 0.0, 0),
        (2, -5.5, *ok[:28], 10.0, 1),
        (3, None, *ok[:28], 10.0, 0),
        (4, 1.0, *ok[:27], float("nan"), 10.0, 0),
        (5, 1.0, *ok[:28], float("inf"), 0),
        (6, 1.0, *ok[:28], -1.0, 0),
        (7, 1.0, *ok[:28], 1.0, 2),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.txn_id: r for r in val.validate_transactions(df).collect()}
    assert [got[i].valid for i in range(1, 8)] == [True, True, False, False, False, False, False]
    assert all((len(got[i].errors) == 0) == got[i].valid for i in got)
    assert val.valid_transactions(df).count() == 2


def test_schema_is_matched_by_name(spark):
    df = spark.createDataFrame([(1.0, 2)], "Amount double, txn_id long")
    with pytest.raises(SchemaMismatchError, match="missing column Time"):
        conform(df, RAW_SCHEMA)
    wrong = spark.createDataFrame([("x",)], "txn_id string")
    with pytest.raises(SchemaMismatchError):
        conform(wrong, RAW_SCHEMA[:1])


def test_stream_equals_batch_and_restarts_without_duplicates(spark):
    folder = tables("sf0.01")
    requests = read_requests(spark, table_path(folder, "score_requests"))
    model = active_artifact(spark.read.parquet(table_path(folder, "model_artifacts")))
    batch = score_requests(val.validate_requests(requests), model)

    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "landing")
    parts = requests.orderBy("received_at", "request_id").withColumn("part", (F.col("request_id") % 2))
    artifacts = table_path(folder, "model_artifacts")
    paths = [os.path.join(work, p) for p in ("scores", "rejected", "checkpoints")]
    # First half arrives, the job stops, the second half arrives, the job resumes.
    parts.filter("part = 0").drop("part").write.parquet(os.path.join(source, "a"))
    run_available(spark, os.path.join(source, "*"), *paths, artifacts_path=artifacts)
    parts.filter("part = 1").drop("part").write.parquet(os.path.join(source, "b"))
    streamed = run_available(spark, os.path.join(source, "*"), *paths, artifacts_path=artifacts)

    cols = batch.columns
    assert sorted(streamed.select(*cols).collect(), key=repr) == sorted(batch.collect(), key=repr)
    rejected = spark.read.parquet(paths[1])
    assert rejected.count() == batch.filter(~F.col("valid")).count()


def test_stream_reads_a_file_and_a_folder_of_part_files(spark):
    folder = tables("sf0.001")
    requests = read_requests(spark, table_path(folder, "score_requests"))
    work = tempfile.mkdtemp(prefix="stream-parts-")
    parts = os.path.join(work, "score_requests.parquet")
    requests.repartition(3).write.parquet(parts)
    artifacts = table_path(folder, "model_artifacts")
    batch = score_requests(val.validate_requests(requests), active_artifact(spark.read.parquet(artifacts)))
    expected = sorted(batch.collect(), key=repr)
    for name, source in (("file", table_path(folder, "score_requests")), ("folder", parts)):
        paths = [os.path.join(work, name, p) for p in ("scores", "rejected", "checkpoints")]
        streamed = run_available(spark, source, *paths, artifacts_path=artifacts)
        assert sorted(streamed.select(*batch.columns).collect(), key=repr) == expected


def times_parsed(df) -> int:
    """How often the plan of ``df`` reads the fields of a request body."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_summary_parses_each_request_once(spark):
    assert times_parsed(serving.request_rejection_summary(spark, tables("sf0.001"))) == 1


def test_shadow_scoring_parses_each_request_once(spark):
    assert times_parsed(serving.shadow_score_candidates(spark, tables("sf0.001"))) == 1


def test_accepted_requests_are_parsed_once(spark):
    assert times_parsed(serving.accepted_once(spark, tables("sf0.001"))) == 1


def test_rejected_requests_are_parsed_once(spark):
    checked = val.validate_requests(read_requests(spark, table_path(tables("sf0.001"), "score_requests")))
    assert times_parsed(val.rejected_requests(checked)) == 1


def test_preprocessing_parses_each_request_once(spark):
    assert times_parsed(serving.preprocess_requests(spark, tables("sf0.001"))) == 1
