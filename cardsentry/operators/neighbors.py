"""Exact nearest rows in many dimensions, block by block.

Rows that lie close in the first principal direction share a block. The search goes through pairs of
blocks: one that lies farther away than every neighbour found so far is left out. Inside a pair the
rows are turned so that a few leading coordinates hold most of their distance. These and the length of
what remains bound every distance from below; the most promising rows are measured first, then only
those whose bound doesn't exceed the distance of the k-th of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # rows of a block
_QUERIES = 512  # rows whose bounds are held at a time
LEADING = 0.95  # share of the variance that the leading coordinates hold

FOUND = "q_id long, c_id long, squared double"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, summed in the order of the features, so that every engine gets the same last bit."""
    total = np.zeros(len(a))
    for column in range(a.shape[1]):
        total += (a[:, column] - b[:, column]) ** 2
    return total


def nearest_in_block(
    ids: np.ndarray, rows: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` nearest ``others`` of each row, by (squared distance, id), and how many distances were measured.

    A row is no neighbour of its own id. Only neighbours within ``reach``, a squared distance for each row,
    are sure to be found.
    """
    centre = others.mean(axis=0)
    spread, axes = np.linalg.eigh((others - centre).T @ (others - centre))
    turned, other_turned = ((x - centre) @ axes[:, ::-1] for x in (rows, others))
    held = np.cumsum(spread[::-1]) / max(spread.sum(), 1e-300)
    n_leading = min(len(held), int(np.searchsorted(held, LEADING)) + 1)

    def leading(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x[:, :n_leading], np.sqrt((x[:, n_leading:] ** 2).sum(axis=1))])

    asked, known = leading(turned), leading(other_turned)
    own_square, known_square = (asked**2).sum(axis=1), (known**2).sum(axis=1)
    rounding = 1e-12 * (own_square + known_square.max(initial=0))
    found, measured, k = [], 0, min(k, len(others))
    for at in range(0, len(rows), _QUERIES):
        part = slice(at, at + _QUERIES)
        bound = own_square[part, None] - 2 * asked[part] @ known.T + known_square - rounding[part, None]
        bound[ids[part, None] == other_ids] = np.inf
        promising = np.argpartition(bound, k - 1, axis=1)[:, :k]
        row = np.repeat(np.arange(len(promising)), k)
        first = squared_distances(rows[part][row], others[promising.ravel()]).reshape(-1, k)
        first[np.take_along_axis(bound, promising, axis=1) == np.inf] = np.inf
        row, other = np.nonzero((bound <= np.minimum(reach[part], first.max(axis=1))[:, None]) & (bound < np.inf))
        squared = squared_distances(rows[part][row], others[other])
        measured += first.size + len(row)
        order = np.lexsort((other_ids[other], squared, row))
        row, other, squared = row[order], other[order], squared[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((ids[part][row[best]], other_ids[other[best]], squared[best]))
    return *map(np.concatenate, zip(*found)), measured


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    return ids, table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def _found(q_id: np.ndarray, c_id: np.ndarray, squared: np.ndarray, _: int = 0) -> pa.Table:
    return pa.table({"q_id": q_id, "c_id": c_id, "squared": squared})


def exact_neighbors(rows: DataFrame, k: int) -> DataFrame:
    """``q_id, c_id, squared``: candidates that hold the ``k`` nearest other rows of every row.

    ``rows`` has a unique ``id``, ``vector``, an array of doubles, ``along``, a number that is never
    farther apart for two rows than they are, and ``block``, ranges of it. A row is compared within its
    block first; only blocks that reach into the distance of its k-th neighbour there are searched too.
    """

    def within(table: pa.Table) -> pa.Table:
        ids, vectors = _matrix(table)
        return _found(*nearest_in_block(ids, vectors, ids, vectors, k, np.full(len(ids), np.inf)))

    near = rows.groupBy("block").applyInArrow(within, FOUND)
    borders = rows.groupBy("block").agg(F.min("along").alias("low"), F.max("along").alias("high")).orderBy("block").collect()
    if len(borders) < 2:
        return near
    near = near.checkpoint()
    # A block smaller than k + 1 rows leaves its rows without a bound.
    reach = near.groupBy("q_id").agg(F.when(F.count("*") >= k, F.max("squared")).otherwise(math.inf).alias("reach"))
    blocks = F.array(*[F.struct(*[F.lit(b[c]).alias(c) for c in ("block", "low", "high")]) for b in borders])
    asked = rows.join(reach, rows["id"] == reach["q_id"], "left").fillna(math.inf, "reach")
    far = F.sqrt("reach") * (1 + 1e-9) + 1e-9 * F.abs("along")
    reached = F.filter(blocks, lambda b: (b["block"] != F.col("block")) & (b["low"] <= F.col("along") + far) & (b["high"] >= F.col("along") - far))
    asked = asked.select("id", "vector", "reach", "block", F.explode(F.transform(reached, lambda b: b["block"])).alias("other"))
    fresh = lambda df, **columns: df.select(*[F.col(old).alias(new) for new, old in columns.items()])  # both sides stem from ``rows``
    pairs = fresh(asked.select("block", "other").distinct(), block="block", other="other")
    known = fresh(rows, id="id", vector="vector", other="block").join(pairs, "other")

    def between(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return _found(*[np.empty(0)] * 3).cast(pa.schema([("q_id", pa.int64()), ("c_id", pa.int64()), ("squared", pa.float64())]))
        return _found(*nearest_in_block(*_matrix(queries), *_matrix(others), k, queries.column("reach").to_numpy()))

    keys = ["block", "other"]
    return near.unionByName(asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(between, FOUND))
