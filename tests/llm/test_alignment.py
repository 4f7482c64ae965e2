"""Tokens of two vocabularies over the same text, against a walk along both."""

from __future__ import annotations

import hashlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsentry.llm.alignment import typical_alignments
from cardsentry.llm.byte_bpe import byte_characters, tokenizer_file
from tests.llm.conftest import documents


def walk(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """The same figures from the libraries' tokens, one text and one token at a time."""
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    back = {c: b for b, c in byte_characters().items()}
    found, counts = [], Counter()
    for _, text in rows:
        a = plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(back[c] for c in plain.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        links, groups = [], []
        if b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            i = j = end_a = end_b = 0
            first = (0, 0)
            while i < len(a):
                links.append((a[i], b[j]))
                to_a, to_b = end_a + len(bytes_a[i]), end_b + len(bytes_b[j])
                if to_a <= to_b:
                    i, end_a = i + 1, to_a
                if to_b <= to_a:
                    j, end_b = j + 1, to_b
                if to_a == to_b:
                    groups.append("|".join(",".join(map(str, ids)) for ids in (a[first[0] : i], b[first[1] : j])))
                    first = (i, j)
        counts.update(set(links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(a) * bool(links), len(b) * bool(links), len(groups), len(links), digest, links))
    most: dict[int, int] = {}
    for (a_id, _), n in counts.items():
        most[a_id] = max(most.get(a_id, 0), n)
    return [
        (doc_id, *figures, sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
        for (doc_id, _), (*figures, links) in zip(rows, found)
    ]


def test_alignment_equals_a_walk_along_both_sides(spark, tmp_path, odd_rows):
    long_text = "Zwölf laxe Typen qualmen verdächtig süße Objekte.  " * 25_000  # over a megabyte
    rows = [*odd_rows, (50, "a literal ▁ can't be told from a space"), (51, " starts with a space"), (52, long_text), (53, "x</s><unk>y")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = typical_alignments(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(walk(rows), key=repr)


def test_no_documents_give_no_alignments(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert typical_alignments(spark, str(tmp_path)).isEmpty()
