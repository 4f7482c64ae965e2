"""Physical plans: built-in expressions only, no shuffle where none is needed."""

from __future__ import annotations

import pytest

from cardsentry.operators import smote
from cardsentry.operators.scoring import active_artifact, score_transactions
from cardsentry.plans import evaluation, preparation, profiling, serving
from cardsentry.sources.schemas import FEATURES, KEY
from cardsentry.sources.tables import table_path
from tests.conftest import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        evaluation.threshold_sweep,
        evaluation.roc_auc,
        preparation.stratified_split,
        preparation.select_features,
        profiling.eda_summary,
        serving.validate_requests,
        serving.evaluate_model_versions,
    ],
)
def test_no_python_workers(spark, query):
    plan = plan_of(query(spark, tables("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scoring_is_a_single_map(spark):
    folder = tables("sf0.001")
    model = active_artifact(spark.read.parquet(table_path(folder, "model_artifacts")))
    scored = score_transactions(preparation.raw_transactions(spark, folder), model)
    plan = plan_of(scored)
    assert "Exchange" not in plan and "Join" not in plan


def test_neighbour_search_limits_each_row_before_the_shuffle(spark):
    _, minority = preparation.scaled_train(spark, tables("sf0.01"))
    plan = plan_of(smote.smote_neighbors(minority.select(KEY, *FEATURES)))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
