"""SMOTE neighbours, synthesis and resampling against brute-force numpy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.operators import smote
from cardsentry.operators.neighbors import nearest_in_block
from cardsentry.plans import preparation
from cardsentry.sources.schemas import FEATURES
from tests.conftest import tables

FEATS = ["f1", "f2", "f3", "f4"]


def minority_frame(spark, n=60, seed=7, duplicates=True):
    rng = np.random.default_rng(seed)
    x = rng.standard_t(3, size=(n, len(FEATS)))
    if duplicates:
        x[5] = x[4]
        x[9] = x[4]
    rows = [(int(100 + 3 * i), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "txn_id long, " + ", ".join(f"{f} double" for f in FEATS)), rows


def brute_neighbors(rows, k=5):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:] for r in rows])
    out = {}
    for i, me in enumerate(ids):
        d2 = ((x - x[i]) ** 2).sum(axis=1)
        order = np.lexsort((ids, d2))
        out[int(me)] = ids[order[ids[order] != me][:k]].tolist()
    return out


def test_exact_neighbors_match_brute_force(spark):
    df, rows = minority_frame(spark)
    got = {}
    for r in smote.smote_neighbors(df, features=FEATS).collect():
        got.setdefault(r.txn_id, {})[r.rank] = r.neighbor_id
    want = brute_neighbors(rows)
    assert {k: [v[i] for i in range(1, 6)] for k, v in got.items()} == want
    # Identical rows are each other's nearest neighbours at distance 0.
    d = {(r.txn_id, r.neighbor_id): r.distance for r in smote.smote_neighbors(df, features=FEATS).collect()}
    assert d[(112, 115)] == 0.0


def scaled_rows(spark, n):
    scaled = preparation.robust_scaler_transform(spark, tables("sf0.1")).orderBy("txn_id").limit(n)
    return [(r.txn_id, *(r[f] for f in FEATURES)) for r in scaled.collect()]


def test_exact_neighbors_measure_few_distances(spark):
    rows = scaled_rows(spark, 4000)
    ids, x = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    q, c, _, measured = nearest_in_block(ids, x, ids, x, 5, np.full(len(ids), np.inf))
    assert measured <= 0.05 * len(ids) ** 2
    want = brute_neighbors(rows)
    assert dict(zip(q[::5].tolist(), c.reshape(-1, 5).tolist())) == want
    # The same over several blocks.
    df = spark.createDataFrame(rows, "txn_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    got = smote.smote_neighbors(df, block=1000).orderBy("txn_id", "rank").collect()
    assert [r.neighbor_id for r in got] == [j for i in sorted(want) for j in want[i]]


def test_exact_neighbors_over_blocks_smaller_than_the_list(spark):
    df, rows = minority_frame(spark)
    got = smote.smote_neighbors(df, features=FEATS, block=4).orderBy("txn_id", "rank").collect()
    assert [(r.txn_id, r.neighbor_id) for r in got] == [(i, j) for i, near in sorted(brute_neighbors(rows).items()) for j in near]


def test_approx_neighbors_recall(spark):
    df, rows = minority_frame(spark, n=300, seed=3)
    want = brute_neighbors(rows)
    got = smote.approx_smote_neighbors(df, features=FEATS).collect()
    pairs = {(r.txn_id, r.neighbor_id) for r in got}
    truth = {(k, v) for k, vs in want.items() for v in vs}
    assert all(r.txn_id != r.neighbor_id for r in got)
    assert len(pairs & truth) / len(truth) >= 0.9


def test_approx_neighbors_recall_on_thousands_of_rows(spark):
    rows = scaled_rows(spark, 4000)
    df = spark.createDataFrame(rows, "txn_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    truth = {(k, v) for k, vs in brute_neighbors(rows).items() for v in vs}
    pairs = {(r.txn_id, r.neighbor_id) for r in smote.approx_smote_neighbors(df).collect()}
    assert len(pairs) == len(truth) == 20_000
    assert len(pairs & truth) >= 0.9 * len(truth)


def test_too_few_minority_rows_is_an_error(spark):
    df, _ = minority_frame(spark, n=5, duplicates=False)
    with pytest.raises(ValueError, match="at least 6"):
        smote.smote_neighbors(df, features=FEATS)


def h(tag, i):
    return int(hashlib.md5(f"42:{tag}:{i}".encode()).hexdigest()[:8], 16)


def test_synthesis_follows_the_hashed_draws(spark):
    df, rows = minority_frame(spark, n=20)
    nn = smote.smote_neighbors(df, features=FEATS)
    made = {r.txn_id: r for r in smote.synthesize(spark, df, nn, 50, features=FEATS).collect()}
    by_id = {r[0]: np.array(r[1:]) for r in rows}
    order = sorted(by_id)
    neighbors = brute_neighbors(rows)
    pairs = [(x, y) for x in order for y in neighbors[x]]
    for i in range(50):
        x, y = pairs[h("pair", i) % len(pairs)]
        u = h("gap", i) / 2**32
        want = by_id[x] + u * (by_id[y] - by_id[x])
        got = np.array([getattr(made[-(i + 1)], f) for f in FEATS])
        assert np.allclose(got, want, rtol=0, atol=1e-12)
        assert made[-(i + 1)].Class == 1


def test_resample_balances_and_leaves_balanced_input_alone(spark):
    df, _ = minority_frame(spark, n=12)
    minority = df.withColumn("Class", F.lit(1))
    majority = spark.createDataFrame([(10_000 + i, 0.0, 0.0, 0.0, float(i), 0) for i in range(40)], minority.schema)
    out = smote.smote_resample(spark, minority.unionByName(majority), features=FEATS)
    counts = {r.Class: r["count"] for r in out.groupBy("Class").count().collect()}
    assert counts == {0: 40, 1: 40}
    assert out.filter("synthetic").count() == 28
    same = smote.smote_resample(spark, minority.unionByName(majority.limit(12)), features=FEATS)
    assert same.count() == 24 and same.filter("synthetic").count() == 0
