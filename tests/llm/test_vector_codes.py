"""Codebooks and codes, against k-means that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cardsentry.llm.vector_codes import compressed_embeddings, distances, fit_codebooks


def plain_k_means(rows: list[tuple]) -> list[tuple]:
    kept = [row for row in rows if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])]
    vectors = np.array([[math.floor(1024 * float(np.float32(x))) for x in row[1]] for row in kept])
    parts = np.split(vectors, 4, axis=1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], vectors[i].tolist()))[:256]
    books = [part[first] for part in parts]
    compare = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(4):
        for part, book in zip(parts, books):
            nearest = compare(part, book).argmin(axis=1)
            for entry in set(nearest.tolist()):
                members = part[nearest == entry]
                book[entry] = members.sum(axis=0) // len(members)
    found = [compare(part, book) for part, book in zip(parts, books)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in found) for i in range(len(kept))]
    errors = [int(sum(d[i].min() for d in found)) for i in range(len(kept))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {label: sum(e for e, r in zip(errors, kept) if r[2] == label) for label in {r[2] for r in kept}}
    return [(row[0], code, error, by_label[row[2]], digest) for row, code, error in zip(kept, codes, errors)]


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_plain_k_means(spark, tmp_path, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(20, 8))
    vectors = (centres[draw.integers(0, 20, n)] + draw.normal(scale=0.2, size=(n, 8))).round(1)  # with many ties
    rows = [(i * 3, v, i % 4 or None) for i, v in enumerate(vectors.tolist())]
    rows += [(9000, rows[0][1], 2), (9000, rows[0][1], 2), (9001, None, 1), (9002, [0.5] * 7 + [math.nan], 1), (9003, [None] * 8, 1), (9004, [math.inf] * 8, 1)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, label int, near string")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = [tuple(row) for row in compressed_embeddings(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(plain_k_means(rows))


def test_large_components_are_compared_exactly():
    parts, entries = np.array([[2**29, -(2**29)]]), np.array([[2**29 + 1, -(2**29)], [2**29, -(2**29) + 2]])
    assert distances(parts, entries).tolist() == [[1, 4]]


def test_odd_lengths_and_an_empty_table(spark):
    schema = "vec_id long, label int, vector array<long>"
    assert fit_codebooks(spark.createDataFrame([], schema))[1].isEmpty()
    rows = [(1, 0, [1, 2, 3, 4]), (2, 0, [1, 2, 3]), (3, 0, [1] * 8), (None, 0, [1, 2, 3, 5]), (4, 0, None)]
    codebooks, found = fit_codebooks(spark.createDataFrame(rows, schema))
    assert codebooks.entries.shape == (4, 2, 1)
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0)]
