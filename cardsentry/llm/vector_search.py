"""Exact search for the vectors with the highest inner products, by an impact-ordered index.

The postings of a shard, its vectors' components, lie in segments by size, the largest first. A block
of queries reads them score at a time. What is still unread bounds every score from above and below;
reading stops once few vectors can still be among the best, which is a proof and no guess, and those
few are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.sources.tables import table_path

SHARD = 8192  # vectors in an index shard
BLOCK = 1024  # queries that a task runs over a shard
TOGETHER = 128  # queries that read the segments together
SEGMENTS = 8  # each holds the components down to half the size of those before


class ImpactIndex:
    """Postings of one shard in segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        top = int(size.max(initial=0))
        self.rounding = top * vectors.shape[1] * 2.0**-52
        self.segments, above = [], top
        for floor in [top >> i for i in range(1, SEGMENTS)] + [0]:
            self.segments.append((floor, np.where((size > floor) & (size <= above), vectors, 0).T.astype(float)))
            above = floor

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of each query's ``k`` best rows but its own, ties to smaller ids."""
        k = min(k, len(self.ids))
        own = query_ids[:, None] == self.ids
        score, asked = np.where(own, -np.inf, 0.0), queries.astype(float)
        reach = np.abs(asked).sum(axis=1, keepdims=True)
        possible = ~own
        for floor, segment in self.segments:
            score += asked @ segment
            unread = (floor + self.rounding) * reach  # no score changes by more from here on
            least = np.partition(score, -k, axis=1)[:, -k, None] - unread
            possible = (score + unread >= least) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        query, row = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", queries[query], self.vectors[row])
        order = np.lexsort((self.ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query_ids[query[first]], self.ids[row[first]], exact[first]


def quantised(vector: Column, steps: int = 256) -> Column:
    """Components in whole steps, rounded down; null if a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(sound, F.transform(vector, lambda x: F.floor(steps * x.cast("double"))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers whose inner products fit in
    64 bits; other columns are ignored. Candidates are the vectors of the query's length with another
    ``vec_id``. Equal scores rank by ``vec_id``. Fewer candidates give fewer rows. Null ids and
    vectors take no part, equal rows count once, and an empty table on either side gives no rows.
    """

    def cleaned(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
        return kept.dropDuplicates().withColumn("dimensions", F.size("vector"))

    vectors, queries = cleaned(vectors), cleaned(queries)
    shards, blocks = max(1, math.ceil(vectors.count() / SHARD)), max(1, math.ceil(queries.count() / BLOCK))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", place(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", place(blocks)).withColumn("shard", every(shards))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        return ids, flat.reshape(len(ids), -1)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if candidates.num_rows and asked.num_rows:
            index = ImpactIndex(*matrix(candidates))
            query_ids, queries = matrix(asked)
            for at in range(0, len(queries), TOGETHER):
                found.append(index.best(query_ids[at : at + TOGETHER], queries[at : at + TOGETHER], k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["dimensions", "shard", "block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """Which embeddings are closest to those of every fiftieth id?"""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = embeddings.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
