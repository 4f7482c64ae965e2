"""Skew-safe running totals, the exact split and derived row keys against brute-force versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsentry.operators.ordering import bucket_by_edges, exact_quantiles, quantile_edges, range_buckets, running_sums, value_positions
from cardsentry.operators.sampling import class_quotas, derive_row_ids, leaked_test_rows, stratified_split, with_distinct_keys
from cardsentry.sources.tables import with_content_keys


def test_running_sums_match_a_plain_window_with_a_hot_group(spark):
    # Group 'hot' holds a third of the rows; buckets are tiny so many of them are used.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", i, (i * 37) % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    edges = quantile_edges(df, "k", 40)
    got = running_sums(bucket_by_edges(df, "k", edges, "b"), ["g"], "b", ["k"], {"run": F.col("v")}, with_totals=True)
    w = Window.partitionBy("g").orderBy("k")
    want = df.withColumn("run", F.sum("v").over(w)).withColumn("run_total", F.sum("v").over(Window.partitionBy("g")))
    cols = ["g", "k", "run", "run_total"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_quantiles_equal_numpy(spark):
    draw = np.random.default_rng(1)
    columns = {"a": draw.normal(size=901), "b": draw.integers(0, 3, 901).astype(float), "c": np.full(901, 7.5)}
    rows = [tuple(map(float, row)) for row in zip(*columns.values())] + [(None, math.nan, None)]
    df = spark.createDataFrame([(*row, None) for row in rows], "a double, b double, c double, none double")
    probabilities = [0, 0.25, 0.5, 0.75, 0.9, 1]
    got = exact_quantiles(df.repartition(4), [*columns, "none"], probabilities)
    assert got.pop("none") is None
    assert {c: pytest.approx(q, abs=1e-12) for c, q in got.items()} == {c: np.quantile(v, probabilities).tolist() for c, v in columns.items()}


def test_positions_are_found_over_many_ranges(spark):
    counts = spark.createDataFrame([("x", float(v), v % 4 + 1) for v in range(500)], "feature string, value double, count long")
    every = [float(v) for v in range(500) for _ in range(v % 4 + 1)]
    wanted = [0, 1, 77, 640, len(every) - 1]
    assert value_positions(range_buckets(counts, ["feature", "value"], "r", 40), "r", {"x": wanted}) == {"x": {p: every[p] for p in wanted}}


def test_class_quotas_follow_the_largest_remainder_rule():
    assert class_quotas({0: 284315, 1: 492}) == {0: 56864, 1: 98}
    with pytest.raises(ValueError):
        class_quotas({0: 100, 1: 1})


def brute_split(rows, seed=42):
    counts = {}
    for _, c in rows:
        counts[c] = counts.get(c, 0) + 1
    quotas = class_quotas(counts)
    out = {}
    for c in counts:
        members = sorted((hashlib.md5(f"{seed}:split:{k}".encode()).hexdigest(), k) for k, cc in rows if cc == c)
        for i, (_, k) in enumerate(members):
            out[k] = "test" if i < quotas[c] else "train"
    return out


def test_split_matches_brute_force_and_ignores_partitioning(spark):
    rows = [(1000 + 7 * i, 1 if i % 13 == 0 else 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    want = brute_split(rows)
    for parts, per_bucket in ((1, 100_000), (7, 30)):
        got = {r.txn_id: r.split for r in stratified_split(df.repartition(parts), rows_per_bucket=per_bucket).collect()}
        assert got == want


def test_derive_row_ids_counts_copies_and_orders_them(spark):
    # Content repeats, including NULL and NaN values, and one content holds a third of the rows.
    nan = float("nan")
    contents = [(1.0, None, 0), (1.0, None, 0), (nan, 2.0, 1), (3.0, 4.0, 0)]
    rows = []
    for i in range(600):
        c = contents[0] if i % 3 == 0 else contents[1 + i % 3]
        rows.append((10 * i + 5, *c))
    df = spark.createDataFrame(rows, "txn_id long, a double, b double, Class int")
    got = derive_row_ids(df, ["a", "b", "Class"]).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    groups = {}
    for r in sorted(rows):
        groups.setdefault(key(r[1:]), []).append(r[0])
    for r in got:
        members = groups[key((r.a, r.b, r.Class))]
        assert r.copies == len(members)
        assert r.dup_ordinal == members.index(r.txn_id)
        assert r.row_key >= 0
    keys = {(key((r.a, r.b, r.Class)), r.dup_ordinal): r.row_key for r in got}
    assert len(set(keys.values())) == len(keys)
    again = {r.txn_id: r.row_key for r in derive_row_ids(df.repartition(5), ["a", "b", "Class"]).collect()}
    assert again == {r.txn_id: r.row_key for r in got}


def test_rows_that_draw_the_same_key_draw_again(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "i long")
    first, again = ({r.i: r.row_key for r in with_distinct_keys(rows, ["i"], bits=9).collect()} for rows in (df, df.repartition(5, "i")))
    assert first == again and len(set(first.values())) == 300 and max(first.values()) < 512


def test_content_keys_keep_signed_zeros_and_copies(spark):
    rows = [(0.0, 1), (-0.0, 1), (-0.0, 1), (None, 1), (math.nan, 1)] * 40
    df = spark.createDataFrame(rows, "a double, b int")
    one, other = (with_content_keys(part).collect() for part in (df.repartition(1), df.repartition(7)))
    assert sorted(map(repr, one)) == sorted(map(repr, other))
    assert len({r.txn_id for r in one}) == 200 and min(r.txn_id for r in one) >= 0
    assert sorted(repr((r.a, r.b)) for r in one) == sorted(map(repr, rows))


def test_leaked_rows_equal_a_lookup_of_every_row(spark):
    # A third of the rows has one content; 0.0 equals -0.0, and Time doesn't count.
    rows = [(i, float(i), 0.0 if i % 2 else -0.0, float(i % 3 and i % 50), int(i % 7 == 0), "test" if i % 5 == 0 else "train") for i in range(400)]
    split = spark.createDataFrame(rows, "txn_id long, Time double, a double, b double, Class int, split string")
    expected = []
    for i, _, a, b, label, side in rows:
        train = [r[4] for r in rows if r[5] == "train" and r[2:4] == (a, b)]
        expected += [(i, label, len(train), sum(train))] if side == "test" and train else []
    assert sorted(map(tuple, leaked_test_rows(split, ["a", "b"]).collect())) == expected
