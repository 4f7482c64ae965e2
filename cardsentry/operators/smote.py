"""SMOTE oversampling (Chawla et al., JAIR 16, 2002) as Spark joins.

Three steps that can be checked apart:

* ``smote_neighbors``: the k nearest other minority rows of each minority row, by (squared distance,
  neighbour id). An exact search over blocks of rows (``neighbors``) that measures few of the distances.
* ``smote_synthesize``: row ``i`` takes pair ``h('pair', i) mod (k m)`` and a gap
  ``u = h('gap', i) / 2^32`` shared by all features, with ``h`` a seeded md5 draw, so output is
  the same under any partitioning and on any retry.
* ``smote_resample``: the original train rows plus the synthetic ones.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions import hash_int
from cardsentry.operators.neighbors import BLOCK, exact_neighbors
from cardsentry.operators.ordering import bucket_by_edges, quantile_edges, range_buckets, running_sums
from cardsentry.sources.schemas import FEATURES, KEY, LABEL
from cardsentry.sources.storage import run_dir

K_NEIGHBORS = 5
SEED = 42
# Pair tables up to this many bytes are broadcast to the synthetic rows.
BROADCAST_PAIR_BYTES = 64 * 1024 * 1024
# The approximate search follows this many links for each neighbour asked for, and ends with the
# round that changes no more than this share of them.
LINKS_PER_NEIGHBOR = 3
SETTLED = 0.01


VEC = "__vec"


def _squared_distance(a: str, b: str) -> Column:
    """Sum of squared differences of two feature arrays, accumulated in feature order."""
    diffs = F.zip_with(F.col(a), F.col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def _as_vector(df: DataFrame, features: list[str]) -> DataFrame:
    """Key plus the features as one array column, so joins carry a single value per side."""
    return df.select(KEY, F.array(*[F.col(f).cast("double") for f in features]).alias(VEC))


def _principal_directions(minority: DataFrame, features: list[str], k: int = 2) -> list[np.ndarray]:
    """Unit principal directions of the features (a distributed covariance; 30 x 30 on the driver)."""
    vec = VectorAssembler(inputCols=features, outputCol="__vec").transform(minority.select(*features))
    model = PCA(k=min(k, len(features)), inputCol="__vec", outputCol="__pc").fit(vec)
    pcs = model.pc.toArray()
    dirs = []
    for j in range(pcs.shape[1]):
        v = np.asarray(pcs[:, j], dtype=float)
        norm = float(np.linalg.norm(v))
        dirs.append(v / norm if norm > 0 else np.eye(len(features))[j])
    return dirs


def _project(direction: np.ndarray) -> Column:
    """Dot product of the feature array with a unit direction."""
    weights = F.array(*[F.lit(float(w)) for w in direction.tolist()])
    return F.aggregate(F.zip_with(F.col(VEC), weights, lambda x, w: x * w), F.lit(0.0), lambda acc, t: acc + t)


def _check_minority(m: int, k: int) -> None:
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, got {m}")


def _rank_window_candidates(rows: DataFrame, m: int, k: int, block: int, key: str = KEY) -> DataFrame:
    """Pairs (query, candidate) of rows at most about ``2 * block`` apart in projection order."""
    n_buckets = max(1, math.ceil(m / 50_000))
    edges = quantile_edges(rows, "__u", n_buckets)
    ranked = running_sums(
        bucket_by_edges(rows, "__u", edges, "__ub"), [], "__ub", ["__u", key], {"__r": F.lit(1)},
        inclusive=False, small_offsets=True,
    ).withColumn("__blk", F.floor(F.col("__r") / F.lit(block)))
    q = ranked.select(F.col(key).alias("q_id"), F.explode(F.array(F.col("__blk") - 1, F.col("__blk"), F.col("__blk") + 1)).alias("__blk"))
    c = ranked.select(F.col(key).alias("c_id"), "__blk")
    return q.join(c, "__blk").filter(F.col("q_id") != F.col("c_id")).select("q_id", "c_id")


def _attach(pairs: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    qa = rows.select(F.col(key).alias("q_id"), F.col(VEC).alias("q_vec"))
    ca = rows.select(F.col(key).alias("c_id"), F.col(VEC).alias("c_vec"))
    return pairs.join(qa, "q_id").join(ca, "c_id")


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    """Keep the k nearest per query by (squared distance, neighbour id); partial top-k before the shuffle."""
    order = Window.partitionBy("q_id").orderBy("__d2", "c_id")
    return (
        cands.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= F.lit(k))
        .select(
            F.col("q_id").alias(KEY),
            F.col("rank").cast("int").alias("rank"),
            F.col("c_id").alias("neighbor_id"),
            F.sqrt("__d2").alias("distance"),
        )
    )


def smote_neighbors(minority: DataFrame, k: int = K_NEIGHBORS, features: list[str] | None = None, block: int = BLOCK) -> DataFrame:
    """Exact k nearest other minority rows: ``txn_id, rank, neighbor_id, distance``.

    Euclidean distance over ``features``; self is excluded by key, so identical rows are
    neighbours at distance 0. Ties in distance go to the lower neighbour id. About ``block`` rows are
    compared with as many others at a time.
    """
    features = features or list(FEATURES)
    rows = _as_vector(minority, features)
    m = rows.count()
    _check_minority(m, k)
    if m <= block:
        rows = rows.withColumns({"along": F.lit(0.0), "block": F.lit(0)})
    else:
        along = _project(_principal_directions(minority, features, 1)[0])
        rows = range_buckets(rows.withColumn("along", along), ["along", KEY], "block", math.ceil(m / block))
    found = exact_neighbors(rows.withColumnsRenamed({KEY: "id", VEC: "vector"}), k)
    return _top_k(found.withColumnRenamed("squared", "__d2"), k)


def _nearest(pairs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """The ``width`` nearest candidates of each query, with their squared distances."""
    cands = _attach(pairs.distinct(), rows).select("q_id", "c_id", _squared_distance("q_vec", "c_vec").alias("__d2"))
    order = Window.partitionBy("q_id").orderBy("__d2", "c_id")
    return cands.withColumn("__n", F.row_number().over(order)).filter(F.col("__n") <= F.lit(width)).drop("__n")


def _neighbors_of_neighbors(near: DataFrame, width: int) -> DataFrame:
    """Each row with its neighbours so far and with theirs.

    Links count in both directions, but a row that is near to very many others leads back only to
    the ``width`` nearest of them, so that no row has more than ``2 * width`` links.
    """
    order = Window.partitionBy("c_id").orderBy("__d2", "q_id")
    back = near.withColumn("__n", F.row_number().over(order)).filter(F.col("__n") <= F.lit(width))
    links = near.select("q_id", "c_id").union(back.select("c_id", "q_id")).distinct()
    onward = links.select(F.col("q_id").alias("__via"), F.col("c_id").alias("__far"))
    further = links.join(onward, F.col("c_id") == F.col("__via")).select("q_id", F.col("__far").alias("c_id"))
    return links.union(further.filter(F.col("q_id") != F.col("c_id")))


def approx_smote_neighbors(
    minority: DataFrame,
    k: int = K_NEIGHBORS,
    features: list[str] | None = None,
    n_directions: int = 6,
    block: int = 16,
) -> DataFrame:
    """Approximate k nearest other minority rows, with exact distances for the rows it lists.

    The first candidates are rows close in rank along several principal directions. Each round then
    compares every row with its neighbours' neighbours, until hardly any list changes. A round's work
    is linear in the minority size, for sets too large even for the pruned exact search.
    """
    features = features or list(FEATURES)
    spark = minority.sparkSession
    folder = run_dir(spark, "approx-neighbors")
    _as_vector(minority, features).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    m = rows.count()
    _check_minority(m, k)
    pairs = None
    for direction in _principal_directions(minority, features, n_directions):
        cand = _rank_window_candidates(rows.withColumn("__u", _project(direction)), m, k, max(block, k + 1))
        pairs = cand if pairs is None else pairs.unionByName(cand)
    width = LINKS_PER_NEIGHBOR * k
    _nearest(pairs, rows, width).write.parquet(f"{folder}/0")
    near = spark.read.parquet(f"{folder}/0")
    for number in itertools.count(1):
        _nearest(_neighbors_of_neighbors(near, width), rows, width).write.parquet(f"{folder}/{number}")
        before, near = near, spark.read.parquet(f"{folder}/{number}")
        if near.join(before, ["q_id", "c_id"], "left_anti").count() <= SETTLED * width * m:
            return _top_k(near, k)


def synthesize(
    spark: SparkSession,
    minority: DataFrame,
    neighbors: DataFrame,
    n_new: int,
    k: int = K_NEIGHBORS,
    seed: int = SEED,
    features: list[str] | None = None,
) -> DataFrame:
    """``n_new`` synthetic minority rows on segments between minority rows and their neighbours.

    Pairs are numbered ``q = 0, 1, ...`` in (txn_id, rank) order; row ``i`` takes pair
    ``h('pair', i) mod (k m)`` and gap ``u = h('gap', i) / 2^32``; each feature becomes
    ``x + u (y - x)``. Keys are ``-(i + 1)`` and Class is 1.
    """
    features = features or list(FEATURES)
    out_cols = [KEY] + features + [LABEL]
    if n_new <= 0:
        return spark.createDataFrame([], minority.select(*out_cols).schema)
    rows = _as_vector(minority, features)
    m = rows.count()
    # Ordinal of each minority row in key order, then pair number q = k * ordinal + rank - 1.
    ordinals = running_sums(
        range_buckets(rows.select(KEY), [KEY], "__b"),
        [], "__b", [KEY], {"__ord": F.lit(1)}, inclusive=False, small_offsets=True,
    ).select(F.col(KEY).alias("__x"), "__ord")
    x = rows.select(F.col(KEY).alias("__x"), F.col(VEC).alias("__xv"))
    y = rows.select(F.col(KEY).alias("__y"), F.col(VEC).alias("__yv"))
    pairs = (
        neighbors.select(F.col(KEY).alias("__x"), "rank", F.col("neighbor_id").alias("__y"))
        .join(ordinals, "__x")
        .join(x, "__x")
        .join(y, "__y")
        .select((F.col("__ord") * F.lit(k) + F.col("rank") - F.lit(1)).alias("__q"), "__xv", "__yv")
    )
    n_pairs = k * m
    if n_pairs * 8 * (2 * len(features) + 1) <= BROADCAST_PAIR_BYTES:
        pairs = F.broadcast(pairs)
    n_parts = max(spark.sparkContext.defaultParallelism, math.ceil(n_new / 2_000_000))
    draws = spark.range(0, n_new, 1, n_parts).select(
        F.col("id").alias("__i"),
        F.pmod(hash_int(seed, "pair", F.col("id")), F.lit(n_pairs)).alias("__q"),
        (hash_int(seed, "gap", F.col("id")).cast("double") / F.lit(float(2**32))).alias("__g"),
    )
    made = draws.join(pairs, "__q").select(
        "__i", F.zip_with("__xv", "__yv", lambda a, b: a + F.col("__g") * (b - a)).alias("__v")
    )
    return made.select(
        (-(F.col("__i") + F.lit(1))).alias(KEY),
        *[F.col("__v").getItem(j).alias(f) for j, f in enumerate(features)],
        F.lit(1).cast("int").alias(LABEL),
    )


def smote_resample(
    spark: SparkSession,
    train: DataFrame,
    k: int = K_NEIGHBORS,
    seed: int = SEED,
    features: list[str] | None = None,
    neighbors: DataFrame | None = None,
) -> DataFrame:
    """Balanced training set: the scaled train rows (``synthetic`` false) plus synthetic frauds.

    Adds ``n_majority - n_minority`` rows of Class 1; a set where frauds are not the minority
    gains nothing. Apply to train rows only, never to the test set.
    """
    features = features or list(FEATURES)
    cols = [KEY] + features + [LABEL]
    counts = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_major, n_minor = counts.get(0, 0), counts.get(1, 0)
    base = train.select(*cols).withColumn("synthetic", F.lit(False))
    if n_minor >= n_major:
        return base
    minority = train.filter(F.col(LABEL) == 1).select(KEY, *features)
    nn = neighbors if neighbors is not None else smote_neighbors(minority, k, features)
    made = synthesize(spark, minority, nn, n_major - n_minor, k, seed, features)
    return base.unionByName(made.withColumn("synthetic", F.lit(True)))
