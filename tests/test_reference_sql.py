"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from cardsentry.plans import evaluation, preparation, profiling, serving
from cardsentry.plans.reference_sql import reference_sql
from cardsentry.sources.tables import table_path
from tests.conftest import rows_of, tables

QUERY_MODULES = (evaluation, preparation, profiling, serving)
TABLES = ["card_txns", "score_requests", "model_artifacts", "holdout_scores"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def query_function(name: str):
    for module in QUERY_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, name, scale):
    folder = tables(scale) if scale != "odd" else tables("odd")
    expected = duck(folder).execute(reference_sql()[name]).fetchall()
    got = query_function(name)(spark, folder).collect()
    assert rows_of(got, 7) == rows_of(expected, 7)
