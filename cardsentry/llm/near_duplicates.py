"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Documents with equal sets of shingles are taken together first. Banded MinHash signatures then find
the texts that may be similar, and chains of such texts form a family. Within a family, signatures
are compared batch by batch: a pair is dropped as soon as its similarity, given the hashes that
agree so far, is too unlikely to reach the threshold. What is left is checked on the full sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

SHINGLE = 5  # words
HASHES, BAND = 256, 8  # at a similarity of 0.85, all 32 bands miss a pair with a chance of 4 in 100,000
BATCH = 32  # hashes that are compared before the next decision to go on
MISS = 1e-5  # chance at which a pair may be dropped although it reaches the threshold
TOGETHER = 2048  # texts in a part of a family; two parts are compared in one task
PART_BYTES = 64 << 20  # shingle sets of a part, about
_BLOCK = 1 << 20
_SPACE = re.compile(rb"[ \t\n\v\f\r]")

_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base, inverse = 0x100000001B3, pow(0x100000001B3, -1, 1 << 64)
    up = np.cumprod(np.full(2 * _BLOCK, base, np.uint64))
    return up, np.cumprod(np.full(2 * _BLOCK, inverse, np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _long_word_hash(word: bytes) -> np.ndarray:
    """The hash that ``word_hashes`` gives a word, summed block by block."""
    up, down = _powers()
    total = np.zeros(1, np.uint64)
    for at in range(0, len(word), _BLOCK):
        codes = np.frombuffer(word, np.uint8, min(_BLOCK, len(word) - at), at).astype(np.uint64) + np.uint64(1)
        total += (codes * up[: len(codes)]).sum() * down[:1] * np.uint64(pow(int(up[0]), at, 1 << 64))
    return _mixed(total + np.array([len(word)], np.uint64) * _MIX)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of a text, A-Z lower-cased; equal words have equal hashes."""
    data = text.encode().lower()
    found, at = [], 0
    while at < len(data):
        space = _SPACE.search(data, at + _BLOCK)  # cut after a word
        end = space.start() if space else len(data)
        part, at = data[at:end], end
        last = None
        if len(part) > 2 * _BLOCK - 1:  # its last word is longer than a block
            last = part.split()[-1]
            part = part[: part.rindex(last)]
        codes = np.frombuffer(part, np.uint8)
        inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers()
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)])])
        found.append(_mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _MIX))
        if last is not None:
            found.append(_long_word_hash(last))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the different five-word sequences; of all words together, if there are fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = shingles * _MIX + words[i : len(words) - size + 1 + i]
    return np.unique(_mixed(shingles))


@lru_cache(maxsize=4)
def _functions(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.RandomState(7)
    return draw.randint(0, 1 << 31, hashes).astype(np.uint32) * np.uint32(2) + np.uint32(1), draw.randint(0, 1 << 32, hashes, np.uint64).astype(np.uint32)


def signature(shingles: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The lowest value of each hash function over a set."""
    factor, shift = _functions(hashes)
    lowest = np.full(hashes, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(lowest, (short[at : at + 1024, None] * factor + shift).min(axis=0), out=lowest)
    return lowest


@lru_cache(maxsize=4)
def least_agreeing(threshold: float) -> list[int]:
    """Hashes that must agree after each batch for a pair to stay.

    From a uniform prior, the similarity given ``m`` of ``n`` agreeing hashes follows a beta
    distribution; a pair stays while the chance of ``threshold`` or more is at least ``MISS``.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            shape = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(shape - shape.max())
            if weight[grid >= threshold].sum() >= MISS * weight.sum():
                least.append(m)
                break
    return least


def _described(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of every document's set, and the keys of its bands."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            sizes, digests, bands = [], [], []
            for text in part.column("text").to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys = signature(shingles, n_bands * BAND).reshape(-1, BAND) if len(shingles) else np.empty((0, BAND), np.uint32)
                bands.append([xxhash.xxh3_64_intdigest(key.tobytes(), seed=i) - (1 << 63) for i, key in enumerate(keys)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            sets = [shingle_set(text).tobytes() for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(name) for name in ("doc_id", "family", "parts", "part")] + [pa.array(sets, pa.binary())],
                names=["doc_id", "family", "parts", "part", "shingles"],
            )


def links_between(ids: np.ndarray, sets: list[np.ndarray], part: np.ndarray, threshold: int, n_bands: int = HASHES // BAND) -> list[tuple[int, int]]:
    """Verified links that connect all texts that similar pairs connect.

    Candidates are pairs that share a band. If ``part`` holds two values, only pairs across them are
    looked at. A pair that links found so far connect already is not checked again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, part, sets = ids[order], part[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s, max(HASHES, n_bands * BAND)) for s in sets])
    mixed = signatures[:, : n_bands * BAND].reshape(len(sets), n_bands, BAND).astype(np.uint64) * _powers()[0][:BAND]
    bands = mixed.sum(axis=2)
    least = least_agreeing(threshold / 100)
    across = part[0] != part[-1] or len(np.unique(part)) > 1
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids)):
        last = np.searchsorted(sizes, sizes[i] * 100 // threshold, side="right")  # larger sets can't be similar enough
        others = np.arange(i + 1, last)
        others = others[group[others] != group[i]]
        if across:
            others = others[part[others] != part[i]]
        others = others[(bands[others] == bands[i]).any(axis=1)]
        agreeing = np.zeros(len(others), np.int64)
        for batch, needed in enumerate(least):
            columns = slice(batch * BATCH, (batch + 1) * BATCH)
            agreeing = agreeing + (signatures[others, columns] == signatures[i, columns]).sum(axis=1)
            others, agreeing = others[agreeing >= needed], agreeing[agreeing >= needed]
            if not len(others):
                break
        for j in others[np.argsort(-agreeing, kind="stable")]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= threshold * (sizes[i] + sizes[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def near_duplicates(documents: DataFrame, threshold: int = 85, n_bands: int = HASHES // BAND) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents are linked if at least ``threshold`` percent of the shingles that either has are
    common to both; a lower threshold needs more bands to find as many of the pairs. ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    A null text, or one without words, has no shingles and no links. Rows with a null ``doc_id`` get
    a null component; repeated ids stand for one document. Columns other than ``doc_id`` and
    ``text`` are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    documents.mapInArrow(lambda batches: _described(batches, n_bands), "doc_id long, n_shingles long, digest binary, bands array<long>").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    bands = texts.select("first", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first").alias("b"), F.max("first").alias("most")).where("b < most").select("band", "b")
    families = connected_components(bands.join(shared, "band").select(F.col("first").alias("a"), "b"))

    families = families.withColumnsRenamed({"node": "doc_id", "component": "family"})
    needed = F.greatest(F.count("*") / TOGETHER, F.sum("n_shingles") * 8 / PART_BYTES)
    sizes = families.join(texts.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id").groupBy("family").agg(F.ceil(needed).cast("int").alias("parts"))
    members = families.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    sets = documents.join(members, "doc_id").select("doc_id", "text", "family", "parts", "part").mapInArrow(
        _sets, "doc_id long, family long, parts int, part int, shingles binary"
    )
    # Every two parts of a family meet in one group, each part also by itself.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = sets.withColumn("other", other).select(
        "doc_id", "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "shingles"
    )

    def linked(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        pairs = links_between(group.column("doc_id").to_numpy(), found, group.column("part").to_numpy(), threshold, n_bands)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    links = paired.groupBy("family", "low", "high").applyInArrow(linked, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first")
    firsts = texts.select("digest", "first").join(components, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    firsts.write.parquet(f"{folder}/components")
    return described.select("doc_id", "n_shingles", "digest").join(spark.read.parquet(f"{folder}/components"), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays?"""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
