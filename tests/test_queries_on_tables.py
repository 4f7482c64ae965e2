"""Queries without reference SQL, checked on the given tables against brute-force versions."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from cardsentry.plans import preparation
from cardsentry.sources.schemas import RAW_RECORD
from cardsentry.sources.tables import table_path
from tests.conftest import tables


def test_row_ids_on_the_odd_tables(spark):
    folder = tables("odd")
    raw = pq.read_table(table_path(folder, "card_txns")).to_pylist()

    def content(r):
        return tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in RAW_RECORD)

    groups: dict = {}
    for r in sorted(raw, key=lambda r: r["txn_id"]):
        groups.setdefault(content(r), []).append(r["txn_id"])
    want = {}
    for members in groups.values():
        for i, t in enumerate(members):
            want[t] = (len(members), i)
    got = preparation.derive_row_ids(spark, folder).collect()
    assert {r.txn_id: (r.copies, r.dup_ordinal) for r in got} == want
    keys = [r.row_key for r in got]
    assert len(set(keys)) == len(keys) and min(keys) >= 0


def test_approximate_neighbours_keep_nine_in_ten(spark):
    folder = tables("sf0.1")
    exact = {(r.txn_id, r.neighbor_id) for r in preparation.smote_neighbors(spark, folder).collect()}
    approx = preparation.approx_smote_neighbors(spark, folder).collect()
    found = {(r.txn_id, r.neighbor_id) for r in approx}
    assert len(found & exact) >= 0.9 * len(exact)
    assert all(r.txn_id != r.neighbor_id for r in approx)


def test_approximate_auc_within_its_stated_error(spark):
    from cardsentry.operators import metrics
    from cardsentry.plans import evaluation

    scored = evaluation.holdout(spark, tables("sf0.1"))
    exact = {r.model_name: r.roc_auc for r in metrics.roc_auc_exact(scored, ["model_name"]).collect()}
    approx = {r.model_name: r.roc_auc for r in evaluation.approx_roc_auc(spark, tables("sf0.1")).collect()}
    assert set(exact) == set(approx)
    for name, value in exact.items():
        assert abs(approx[name] - value) <= 0.005 * value
    again = {r.model_name: r.roc_auc for r in metrics.roc_auc_exact(scored.repartition(7), ["model_name"]).collect()}
    assert all(abs(again[k] - exact[k]) < 1e-12 for k in exact)
