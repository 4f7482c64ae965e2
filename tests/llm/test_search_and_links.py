"""Vector search, near-duplicates, licence phrases and archives against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cardsentry.llm import licenses, near_duplicates, vector_search, warc
from cardsentry.llm.components import connected_components
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path
from tests.llm.conftest import documents


def test_best_vectors_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [(i, [draw.randint(-3, 3) for _ in range(6)]) for i in range(200)]  # small numbers: many ties
    odd = [(3, rows[3][1]), (None, [1] * 6), (500, None), (501, [1, 2]), (502, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    expected = []
    for q, query in rows[::10]:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(vectors.limit(0), vectors, 5).isEmpty()


def test_components_equal_a_search_by_hand(spark):
    links = [(1, 2), (2, 3), (3, 2), (9, 8), (7, 7), (None, 4), (20, 10), *[(i, i + 1) for i in range(100, 140)]]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8, 10: 10, 20: 10} | {i: 100 for i in range(100, 141)}


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_words_beside_a_very_long_one_keep_their_hashes():
    short, long = [f"w{i}" for i in range(20)], "xY3" * 1_000_000
    alone = near_duplicates.word_hashes(" ".join(short)).tolist()
    for at in (0, 7, 20):
        found = near_duplicates.word_hashes(" ".join([*short[:at], long, *short[at:]])).tolist()
        assert found[:at] + found[at + 1 :] == alone
    # The same word where it fits into one block with its neighbours, and where it doesn't.
    word = "z" * (near_duplicates._BLOCK + 9)
    assert near_duplicates.word_hashes(word)[0] == near_duplicates.word_hashes("a " * (near_duplicates._BLOCK // 2 - 5) + word)[-1]


@pytest.mark.parametrize("bound", [{"TOGETHER": 8}, {"PART_BYTES": 8 * 146 * 6}])
def test_near_duplicates_equal_all_pairs(spark, odd_rows, monkeypatch, bound):
    for name, value in bound.items():  # so that families are compared in several parts
        monkeypatch.setattr(near_duplicates, name, value)
    draw = random.Random(5)
    rows = [row for row in odd_rows if row[0] is not None]
    for family in range(6):
        words = [f"w{draw.randint(0, 400)}" for _ in range(150)]
        for _ in range(12):
            rows.append((100 + len(rows), " ".join(words)))
            if draw.random() < 0.8:
                words[draw.randrange(len(words))] = f"n{draw.random()}"
    rows += [(900, "ONE"), (901, "a b c"), (902, "A\tb  c"), (903, "a b")]
    sets = {i: _shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = near_duplicates.near_duplicates(documents(spark, [*rows, (None, "ONE")])).collect()
    assert Counter(map(tuple, found)) == Counter([(i, len(sets[i]), component[i]) for i, _ in rows] + [(None, 1, None)])
    assert near_duplicates.near_duplicates(documents(spark, [])).isEmpty()


def test_licence_phrases_stand_where_a_plain_search_finds_them(spark, odd_rows):
    rows = odd_rows + [
        (50, "Under the GNU General Public License, version 3; or the MIT-License. MIT license!"),
        (51, "license gnu public general mit apache by cc"),
        (52, "cc cc by by CC-BY-SA 4.0 apache license " + "filler " * 2000 + "Apache License"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        places = [
            (label, at)
            for phrase, label in licenses.BASE_PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        expected[doc_id, len(words), tuple(sorted(places))] += 1
    found = licenses.scan_licenses(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted((p.label, p.start) for p in r.places or [] if p.base))) for r in found) == expected
    labels = {r.doc_id: {p.label for p in r.places or []} for r in found}
    assert labels[50] == {"gpl", "gpl-3.0", "mit"} and labels[51] == set() and "cc-by-sa" in labels[52]
    assert all(0 <= r.score <= 1 for r in found)
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_archives_give_back_every_page(spark):
    long = "é" * 600  # 1200 bytes
    pages = {1: None, 2: "", 3: long, 4: long, 5: long, 6: "short", 7: "short", 8: "x\r\n\r\ny" * 400}
    folder = run_dir(spark, "pages")
    rows = [(i, f"http://example.org/{i} a\n", html, "clash") for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(table_path(folder, "pages"))
    expected = []
    for i, html in pages.items():
        data, refers_to = (html or "").encode(), 5 if i in (3, 4) else None
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to))
    found = warc.archived_pages(spark, folder).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected
