"""Quality rules against brute force, classifiers on held-out documents, and the whole pipeline."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline
from cardsentry.llm import language_id, quality, toxicity
from cardsentry.sources.tables import table_path
from tests.conftest import tables
from tests.llm.conftest import documents

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_brute_force_in_any_order_of_rules(spark, odd_rows):
    prose = " ".join(f"word{i} and" for i in range(60))
    rows = odd_rows + [(20, prose), (21, "\n".join(["a b c d", "a b c d", " ", "x #1 | <y>"] * 20)), (22, "to be or not to be or not")]
    found = quality.judge_documents(documents(spark, rows), measures=MEASURES).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter((i, *_measures(t or "")) for i, t in rows)
    assert {r.doc_id for r in found if r.rejected_by is None} == {20}
    other_order = quality.judge_documents(documents(spark, rows), (quality.BASE_RULES + quality.PROSE_RULES)[::-1]).collect()
    assert {r.doc_id for r in other_order if r.rejected_by is None} == {20}
    assert quality.judge_documents(documents(spark, [])).isEmpty()


def test_languages_of_held_out_documents(spark, odd_rows):
    texts = spark.read.parquet(table_path(tables("sf0.01"), "documents"))
    found = language_id.document_languages(spark, tables("sf0.01")).where("held_out").join(texts.where("lang is not null"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.9 * found.count() > 0
    model = language_id.fit(texts.limit(0))
    assert {(r.lang_pred, r.score) for r in language_id.identify(documents(spark, odd_rows), model).collect()} == {("und", 0.0)}


def test_toxic_documents_among_the_held_out(spark, odd_rows):
    labels = spark.read.parquet(table_path(tables("sf0.01"), "labels")).select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, tables("sf0.01")).where("held_out").join(labels.where("toxic is not null"), "doc_id").collect()
    toxic, clean = ([r.score for r in found if r.toxic == label] for label in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins >= 0.9 * len(toxic) * len(clean) > 0
    model = toxicity.fit(documents(spark, odd_rows), labels.limit(0))
    scored = toxicity.score_documents(documents(spark, odd_rows), model).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r.score <= 1 for r in scored)


def test_pipeline_packs_each_kept_document_whole(spark):
    folder = tables("sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    lengths, tokens = defaultdict(int), {}
    for p in pieces:
        lengths[p.doc_id] += p.length
        tokens[p.doc_id] = p.doc_tokens
    assert lengths == tokens and tokens
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(folder, "documents")).collect()}
    kept = [texts[i] for i in tokens]
    assert len(set(kept)) == len(kept) < len(texts) and all(len(t.split()) >= 50 for t in kept)


def test_filters_keep_whole_rows_without_an_id_and_repeated_ones_once(spark):
    folder = tables("sf0.001")
    prose = [" ".join(f"w{i}{k} and" for i in range(60)) for k in range(3)]
    rows = [(1, prose[0]), (1, prose[0]), (2, prose[0]), (3, prose[1]), (None, prose[2]), (4, None), (5, "too short")]
    docs = documents(spark, rows)
    good = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert good.columns == docs.columns and Counter(r.doc_id for r in good.collect()) == Counter([1, 1, 2, 3, None])
    # The same id with another text is another document; copies without an id are copies.
    other = " ".join(f"x{i}" for i in range(60))
    more = documents(spark, [(1, other), (None, other), (None, prose[2])])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.coalesce(1).union(more.coalesce(1)), folder)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], (1, other), *rows[3:]])
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert unique.columns == docs.columns and Counter(r.doc_id for r in unique.collect()) == Counter([1, 3, None, 4, 5])
    ordinary = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert ordinary.columns == docs.columns and set(ordinary.collect()) <= set(docs.collect())


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    rows = []
    for first, changed in ((10, [50, 51]), (20, [50, 60, 70])):  # 94 and 85 shingles stay: 88.7 % and 73.9 %
        base = [f"{first}{w}" for w in words]
        rows += [(first, " ".join(base)), (first + 1, " ".join("new" if i in changed else w for i, w in enumerate(base)))]
    base = [f"30{w}" for w in words]
    rows += [(30, " ".join(base)), (31, " ".join("new" if i in (50, 60) else w for i, w in enumerate(base)))]  # 90 stay: 81.8 %
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), tables("sf0.001"))
    assert {r.doc_id for r in kept.collect()} == {10, 20, 21, 30}
