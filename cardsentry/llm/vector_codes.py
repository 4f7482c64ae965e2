"""Vector compression: every part of a vector becomes the number of the nearest entry of a codebook.

The codebooks are fitted by k-means with adaptive distance bounds (Drake and Hamerly, 2012). Each part
keeps its closest entries in order, with a lower bound for the distance of each and one outer bound for
all others. When the entries move, the bounds give way by as much; only parts whose own entry may no
longer be the nearest are compared again, in whole numbers, with the listed entries or, beyond the outer
bound, with all. How many entries are listed follows from how many were needed the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.vector_search import quantised
from cardsentry.sources.storage import ensure_checkpoint_dir
from cardsentry.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
MOST_LISTED, LEAST_LISTED = 32, 4  # entries of a part with bounds of their own
NEEDED = 0.99  # share of the parts settled within their list that the next list must be long enough for
_BATCH = 4096  # vectors that are compared at a time

BOUNDS = "near array<int>, lower array<float>, outer array<float>, searched array<int>"


class Codebooks(NamedTuple):
    """Entries by part, number and position in the part."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all whole numbers in order, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part to every entry."""
    top = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    exact = np.float64 if top < 2**22 and parts.shape[1] < 2**7 else np.int64  # floats hold whole numbers up to 2**53
    x, y = parts.astype(exact), entries.astype(exact)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)


def _below(squared: np.ndarray) -> np.ndarray:
    """Distances rounded down to the precision in which bounds are kept."""
    return np.maximum(np.nextafter(np.sqrt(squared.astype(float)).astype(np.float32), np.float32(0)), 0)


class Bounds(NamedTuple):
    """For one position, each part's closest entries by distance, their lower bounds, and that of all others."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    @classmethod
    def measured(cls, parts: np.ndarray, entries: np.ndarray, listed: int) -> tuple[Bounds, np.ndarray]:
        """Bounds from the distances to all entries, and the distance to the nearest, ties to the lower number."""
        found = distances(parts, entries)
        order = np.argsort(found, axis=1, kind="stable")
        near = order[:, :listed]
        beyond = np.take_along_axis(found, order[:, listed : listed + 1], axis=1)
        outer = _below(beyond[:, 0]) if beyond.shape[1] else np.full(len(parts), np.inf, np.float32)
        near_found = np.take_along_axis(found, near, axis=1)
        return cls(near.astype(np.int32), _below(near_found), outer), near_found[:, 0]

    def updated(self, parts: np.ndarray, old: np.ndarray, entries: np.ndarray, listed: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
        """Bounds for moved entries, the exact distance to the nearest, and how many had to be looked at: 0 if none."""
        moved = np.nextafter(np.sqrt(((entries - old).astype(float) ** 2).sum(axis=1)).astype(np.float32), np.float32(np.inf))
        cut = self.lower[:, listed:].min(axis=1, initial=np.inf)
        near, lower = self.near[:, :listed].copy(), np.nextafter(self.lower[:, :listed] - moved[self.near[:, :listed]], np.float32(-np.inf))
        outer = np.nextafter(np.minimum(self.outer, cut) - moved.max(initial=0), np.float32(-np.inf))
        own = ((parts - entries[near[:, 0]]) ** 2).sum(axis=1)
        reach = np.nextafter(np.sqrt(own.astype(float)).astype(np.float32), np.float32(np.inf))
        possible = lower <= reach[:, None]
        possible[:, 0] = True
        searched = np.where(possible.sum(axis=1) > 1, near.shape[1] - np.argmax(possible[:, ::-1], axis=1), 0)
        lower[:, 0] = _below(own)
        within = np.flatnonzero((searched > 0) & (outer > reach))
        if len(within):
            asked = near[within]
            found = ((parts[within, None, :] - entries[asked]) ** 2).sum(axis=2)
            order = np.lexsort((asked, found), axis=1)
            near[within], found = np.take_along_axis(asked, order, axis=1), np.take_along_axis(found, order, axis=1)
            lower[within], own[within] = _below(found), found[:, 0]
        far = np.flatnonzero(outer <= reach)
        if len(far):
            (near[far], lower[far], outer[far]), own[far] = Bounds.measured(parts[far], entries, listed)
            searched[far] = listed + 1
        return Bounds(near, lower, outer), own, searched


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    flat = np.ascontiguousarray(values).reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())


def assign(vectors: DataFrame, codebooks: Codebooks, before: Codebooks | None, listed: int) -> DataFrame:
    """Every row with the nearest entries to its parts (the first of each list in ``near``) and ``error``.

    ``before`` holds the codebooks that the bounds of ``vectors`` are for; without them all entries are compared.
    """
    n_parts, entries = len(codebooks.entries), codebooks.entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                parts = np.split(_column(batch, "vector"), n_parts, axis=1)
                bounds, errors, searched = [], [], []
                if before is not None:
                    known = [np.split(_column(batch, name), n_parts, axis=1) for name in ("near", "lower", "outer")]
                for p, part in enumerate(parts):
                    if before is None:
                        found, error = Bounds.measured(part, entries[p], listed)
                        depth = np.zeros(len(part), np.int64)
                    else:
                        near, lower, outer = (k[p] for k in known)
                        found, error, depth = Bounds(near, lower, outer[:, 0]).updated(part, before.entries[p], entries[p], listed)
                    bounds.append(found)
                    errors.append(error)
                    searched.append(depth)
                near, lower, outer = (np.stack(b, axis=1) for b in zip(*bounds))
                columns = {name: batch.column(name) for name in ("vec_id", "label", "vector")}
                columns |= {"near": _lists(near), "lower": _lists(lower), "outer": _lists(outer)}
                columns |= {"searched": _lists(np.stack(searched, axis=1).astype(np.int32)), "error": pa.array(sum(errors))}
                yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(run, f"vec_id long, label int, vector array<long>, {BOUNDS}, error long")


def entry_sums(assigned: DataFrame, n_parts: int) -> DataFrame:
    """``part``, ``entry``, ``count`` and ``sums``, the componentwise sums of the parts that an entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for batch in batches:
            if batch.num_rows:
                near = _column(batch, "near").reshape(batch.num_rows, n_parts, -1)[:, :, 0]
                for p, part in enumerate(np.split(_column(batch, "vector"), n_parts, axis=1)):
                    order = np.argsort(near[:, p], kind="stable")
                    entry, first, count = np.unique(near[order, p], return_index=True, return_counts=True)
                    for e, n, sums in zip(entry.tolist(), count.tolist(), np.add.reduceat(part[order], first)):
                        so_far = totals.get((p, e), (0, 0))
                        totals[p, e] = so_far[0] + n, so_far[1] + sums
        rows = [{"part": p, "entry": e, "count": n, "sums": sums.tolist()} for (p, e), (n, sums) in totals.items()]
        kinds = {"part": pa.int32(), "entry": pa.int32(), "count": pa.int64(), "sums": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    partial = assigned.select("vector", "near").mapInArrow(run, "part int, entry int, count long, sums array<long>")
    by_position = partial.select("part", "entry", "count", F.posexplode("sums").alias("position", "sum"))
    sums = by_position.groupBy("part", "entry", "position").agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "sum"))), lambda x: x["sum"])
    return sums.groupBy("part", "entry").agg(F.first("count").alias("count"), ordered.alias("sums"))


def _entries_to_list(assigned: DataFrame, listed: int) -> int:
    """The shortest list in which nearly all parts that found their entry in the last one would find it."""
    depths = assigned.select(F.explode("searched").alias("depth")).where(F.col("depth").between(1, listed))
    depth = depths.groupBy("depth").count().orderBy("depth").collect()
    total, so_far = sum(row["count"] for row in depth), 0
    for row in depth:
        so_far += row["count"]
        if so_far >= NEEDED * total:
            return min(listed, max(LEAST_LISTED, row["depth"]))
    return listed


def fit_codebooks(
    vectors: DataFrame, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[Codebooks, DataFrame]:
    """The codebooks of ``vectors`` (``vec_id``, ``label``, ``vector``) and every vector's nearest entries.

    The rows come back with ``near``, a list of close entries for each part, the nearest first, and
    ``error``, the squared distances to the nearest entries. Vectors are arrays of whole numbers whose squared
    distances fit in 64 bits. The parts of the smallest ids are the first entries (of equal ids, the smaller vector's; null
    ids come last), fewer vectors give fewer entries. An entry without parts stays. Null
    vectors take no part, nor do those that can't be cut equally or are of another length than that of the smallest id.
    Repeated rows count each time. An empty table gives no entries and no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.where(F.col("vector").isNotNull() & (F.size("vector") % n_parts == 0))
    smallest = vectors.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector").alias("length"))).alias("id")).first()["id"]
    length = smallest["length"] if smallest else 0
    rows = vectors.where(F.size("vector") == length)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], np.int64).reshape(len(first), n_parts, length // n_parts)
    codebooks, before, listed = Codebooks(start.transpose(1, 0, 2).copy()), None, min(MOST_LISTED, max(1, len(start)))
    for _ in range(rounds):
        rows = assign(rows, codebooks, before, listed).checkpoint()  # the sums and the next round both read it
        listed = _entries_to_list(rows, listed) if before else listed
        before, codebooks = codebooks, Codebooks(codebooks.entries.copy())
        for row in entry_sums(rows, n_parts).toLocalIterator():
            codebooks.entries[row["part"], row["entry"]] = [total // row["count"] for total in row["sums"]]
    return codebooks, assign(rows, codebooks, before, listed).select("vec_id", "label", "near", "error").checkpoint()


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding in four bytes, with what that loses for it and for its label."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = embeddings.select("vec_id", "label", quantised(F.col("embedding"), 1024).alias("vector"))
    codebooks, found = fit_codebooks(vectors)
    nearest = [F.element_at("near", F.expr(f"size(near) div {PARTS} * {p} + 1").cast("int")) for p in range(PARTS)]
    code = F.lower(F.concat(*[F.lpad(F.hex(entry), 2, "0") for entry in nearest]))
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    found = found.select("vec_id", "label", code.alias("code"), "error").join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))
