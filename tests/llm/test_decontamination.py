"""Benchmark passages in documents, against a lookup of every window."""

from __future__ import annotations

import random
import re

import pytest

from cardsentry.llm import decontamination
from cardsentry.llm.decontamination import benchmark_passages, covered_words, drop_contaminated
from tests.llm.conftest import documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def by_window(texts: list[str | None], items: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Words, words in a window of an item, and the items, of each text."""
    found = []
    for text in texts:
        own, hit, of = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    of.add(item_id)
        found.append((len(own), len(hit), of))
    return found


@pytest.fixture
def rows_and_items():
    draw = random.Random(7)
    some = lambda n, of="abcde": " ".join(draw.choice(of) for _ in range(n))
    items = [(1, some(30)), (2, some(12)), (3, "Ünï 3 words"), (4, None), (5, " .,! "), (6, "a " * 40), (7, some(30)), (7, some(11)), (None, "no id given")]
    items += [items[0], (8, items[0][1])]  # a repeated row, and a copy under another id
    passages = [text for _, text in items if text]
    texts = [some(n) + "\n" + draw.choice(passages).upper() + " - " + some(n) for n in range(0, 60, 3)]
    texts += [None, "", "?!", "ünï 3", "ünï 3 words", "ÜNÏ 3 words", "a" * 50, "a " * 500, "nothing known here", texts[3]]
    return [(n if n % 9 else None, text) for n, text in enumerate(texts)], items


@pytest.mark.parametrize("shard, block", [(1 << 21, 8 << 20), (40, 100)])
def test_passages_equal_a_lookup_of_every_window(spark, monkeypatch, rows_and_items, shard, block):
    rows, items = rows_and_items
    monkeypatch.setattr(decontamination, "SHARD", shard)
    monkeypatch.setattr(decontamination, "TEST_BYTES", block)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(documents(spark, rows), benchmark)
    got = found.select("doc_id", "text", "n_words", covered_words(found.matches).alias("hit"), "matches.item_id").collect()
    expected = [(*row, *figures[:2], figures[2]) for row, figures in zip(rows, by_window([text for _, text in rows], items))]
    assert sorted(((*r[:4], sorted(set(r.item_id), key=str)) for r in got), key=repr) == sorted(((*r[:4], sorted(r[4], key=str)) for r in expected), key=repr)
    clean = drop_contaminated(documents(spark, rows), benchmark)
    assert clean.columns == documents(spark, []).columns
    assert sorted(map(repr, (tuple(r)[:2] for r in clean.collect()))) == sorted(repr(r[:2]) for r in expected if not r[3])


def test_matches_are_the_longest_and_say_where(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    text = f"zero {item} . {' '.join(item.split()[2:])} and {' '.join(item.split()[:9])}"
    found = benchmark_passages(documents(spark, [(1, text)]), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [tuple(m) for m in found.first().matches] == [(5, 1, 13), (5, 14, 11)]


def test_a_text_longer_than_a_block_is_read_whole(spark):
    text = "wort " * 2_000_000 + "one two three"
    found = benchmark_passages(documents(spark, [(1, text)]), spark.createDataFrame([(5, "ONE two three")], "item_id long, text string"))
    row = found.select("n_words", "matches").first()
    assert (row.n_words, [tuple(m) for m in row.matches]) == (2_000_003, [(5, 2_000_000, 3)])


def test_empty_tables(spark, rows_and_items):
    rows, items = rows_and_items
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = benchmark_passages(documents(spark, rows), nothing)
    assert found.count() == len(rows) and found.where("size(matches) > 0").isEmpty()
    assert benchmark_passages(documents(spark, []), spark.createDataFrame(items, nothing.schema)).isEmpty()
