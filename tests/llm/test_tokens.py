"""Token counts, encoding, decoding and packing against the tokenizer libraries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from cardsentry.llm import byte_bpe, packing, token_codec, token_counts
from tests.llm.conftest import documents

JSON, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def test_counts_equal_the_library(spark, odd_rows):
    path = byte_bpe.tokenizer_file(JSON)
    library = Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows)
    assert Counter(map(tuple, token_counts.token_counts(documents(spark, odd_rows), path).collect())) == expected
    assert token_counts.token_counts(documents(spark, []), path).isEmpty()


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, odd_rows):
    path = byte_bpe.tokenizer_file(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    ids = token_codec.encode_documents(documents(spark, odd_rows), path)
    found = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in token_codec.decode_documents(ids, path).collect())
    assert found == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in odd_rows)


def test_tokens_start_where_the_library_says(spark, odd_rows):
    path = byte_bpe.tokenizer_file(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    ids = token_codec.encode_documents(documents(spark, odd_rows), path, starts=True)
    found = Counter((r.doc_id, tuple(r.starts), bytes(r.decoded)) for r in token_codec.decode_documents(ids, path).collect())
    places = lambda text: tuple(library.decode_with_offsets(library.encode_ordinary(text))[1]) if text else ()
    assert found == Counter((i, places(t), (t or "").encode()) for i, t in odd_rows)


def test_slices_of_ids_put_split_characters_together():
    bpe = byte_bpe.load(byte_bpe.tokenizer_file(RANKS))
    text = "x \U0001f9ff 你好 naïve ༄"
    ids, table = np.frombuffer(bpe.encode(text), "<u4"), bpe.token_bytes()
    for cut in range(len(ids) + 1):
        assert "".join(byte_bpe.decode_slices([ids[:cut], ids[cut:]], table)) == text


def test_pieces_hold_every_id_once_and_fill_sequences_without_gaps(spark, odd_rows):
    path = byte_bpe.tokenizer_file(JSON)
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents(spark, odd_rows), path, capacity=64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_document[p.doc_id].append((p.start, tuple(np.frombuffer(p.ids, "<u4"))))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    expected = defaultdict(list)
    for doc_id, text in odd_rows:
        ids = (*library.encode(text or "", add_special_tokens=False).ids, 0)
        expected[doc_id] += [(at, ids[at : at + 64]) for at in range(0, len(ids), 64)]
    assert {k: sorted(v) for k, v in by_document.items()} == {k: sorted(v) for k, v in expected.items()}


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(3)
    for _ in range(50):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 60))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 30) - length)
        used = Counter()
        for length, (window, _) in zip(lengths, packing.best_fit(lengths, 30)):
            used[window] += length
        assert sorted(30 - n for n in used.values()) == sorted(rooms)
