"""Token counts of whole texts without making their ids.

Each map task turns its documents into pre-token frequencies. Pre-tokens that are entries of the
vocabulary, which are the frequent ones, are counted on the spot. The others travel, with the
documents they stand in, to the one task that counts the pieces of that pre-token, and the products
of pieces and frequency are summed by document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.byte_bpe import blocks, load, pieces, split_rule, tokenizer_file
from cardsentry.sources.tables import table_path

_DOCS = 4096  # documents whose frequencies a map task gathers before it sends them on
_TIMES = 1 << 19  # an entry holds the document's place in the upper 12 bits and a frequency below this
_COMMON = 64  # a pre-token in more than 1 of so many documents is spread over as many tasks

_FREQUENCIES = "piece string, spread int, chunk long, entries array<int>, doc_id long, n_bytes long, known long"


@lru_cache(maxsize=1)
def vocabulary_counts(path: str) -> dict[str, int]:
    """Number of tokens of every vocabulary entry that is a pre-token of its own."""
    bpe, rule = load(path), split_rule()
    entries = []
    for token in bpe.token_bytes():
        text = token.decode("utf-8", "ignore")
        if text and text not in bpe.specials and text.encode() == token and rule.fullmatch(text) and rule.findall(text) == [text]:
            entries.append(text)
    return dict(zip(entries, map(len, (e.ids for e in bpe.tokenizer.encode_batch(entries, add_special_tokens=False)))))


def frequencies(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of pre-tokens with the documents they stand in, and a row for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials, known, split = load(path).specials, vocabulary_counts(path), split_rule().findall
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCS):
                part = batch.slice(start, _DOCS)
                yield _frequencies_of(part, chunk, specials, known, split)
                chunk += 1

    return run


def _frequencies_of(part: pa.RecordBatch, chunk: int, specials: list[str], known: dict[str, int], split: Callable) -> pa.RecordBatch:
    starts, later = defaultdict(list), defaultdict(list)
    sizes, tokens = [], np.zeros(part.num_rows, np.int64)
    for i, text in enumerate(part.column("text").to_pylist()):
        text = text or ""
        sizes.append(len(text.encode()))
        between = [text]
        for special in specials:
            between = [t for one in between for t in one.split(special)]
        tokens[i] = len(between) - 1
        seen: Counter = Counter()
        for block in chain.from_iterable(map(blocks, between)):
            first, *rest = pieces(block)
            starts[first].append(i * _TIMES + 1)
            seen.update(rest)
        for piece, times in seen.items():
            while times >= _TIMES:
                later[piece].append(i * _TIMES + _TIMES - 1)
                times -= _TIMES - 1
            later[piece].append(i * _TIMES + times)
    unknown = defaultdict(list)
    where, add = [], []
    for before, found in (("", starts), (" ", later)):
        for piece, entries in found.items():
            for pretoken in split(before + piece):
                if pretoken in known:
                    where.append(entries)
                    add.append(known[pretoken])
                else:
                    unknown[pretoken].append(entries)
    lengths = np.fromiter(map(len, where), np.int64, len(where))
    entries = np.fromiter(chain.from_iterable(where), np.int64, int(lengths.sum()))
    times = (entries % _TIMES) * np.repeat(np.array(add, np.int64), lengths)
    np.add.at(tokens, entries // _TIMES, times)

    lists = [list(chain.from_iterable(e)) if len(e) > 1 else e[0] for e in unknown.values()]
    n, rows = part.num_rows, len(unknown) + part.num_rows
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))), np.zeros(n, np.int64)])
    offsets[len(lists) + 1 :] = offsets[len(lists)]
    flat = np.fromiter(chain.from_iterable(lists), np.int64, int(offsets[-1])).astype(np.int32)
    common = np.diff(offsets)[: len(lists)] * _COMMON > max(n, _COMMON)
    nothing = [None] * len(unknown)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*unknown, *[None] * n], pa.string()),
            pa.array([*np.where(common, 1 + chunk % _COMMON, 0).tolist(), *range(n)], pa.int32()),
            pa.array(np.full(rows, chunk)),
            pa.ListArray.from_arrays(offsets.astype(np.int32), flat),
            pa.array([*nothing, *part.column("doc_id").to_pylist()], pa.int64()),
            pa.array([*nothing, *sizes], pa.int64()),
            pa.array([*nothing, *tokens.tolist()], pa.int64()),
        ],
        names=["piece", "spread", "chunk", "entries", "doc_id", "n_bytes", "known"],
    )


def count_pieces(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the tokens of each distinct pre-token once and join them to its frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        counts: dict[str, int] = {}
        for batch in batches:
            found = batch.column("piece").to_pylist()
            if new := list({p for p in found if p is not None} - counts.keys()):
                counts.update(zip(new, (len(model.word(p)) // 4 for p in new)))
            entries = batch.column("entries")
            lengths = entries.value_lengths().to_numpy(zero_copy_only=False)
            values = entries.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            each = np.repeat(np.array([counts[p] if p is not None else 0 for p in found], np.int64), lengths)
            owner = np.repeat(batch.column("chunk").to_numpy(zero_copy_only=False), lengths) * _DOCS + values // _TIMES
            documents = batch.filter(batch.column("piece").is_null())
            rows, place = np.unique(owner, return_inverse=True)
            tokens = np.zeros(len(rows), np.int64)
            np.add.at(tokens, place, values % _TIMES * each)
            nothing = pa.nulls(len(rows), pa.int64())
            own = documents.column("chunk").to_numpy(zero_copy_only=False) * _DOCS + documents.column("spread").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(rows), nothing, nothing, pa.array(tokens)], names=["row", "doc_id", "n_bytes", "tokens"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), documents.column("doc_id"), documents.column("n_bytes"), documents.column("known")],
                names=["row", "doc_id", "n_bytes", "tokens"],
            )

    return run


def token_counts(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``documents``.

    ``documents`` has ``doc_id`` and ``text`` and is a scan or a checkpoint, so that a lost task
    reads the same rows again; other columns are ignored. A null text counts as empty: no bytes, no
    tokens. Rows with a null or repeated ``doc_id`` each keep a row of their own. Special tokens are
    not added; their strings inside a text count as one token each. An empty table gives no rows.
    """
    found = documents.select("doc_id", "text").mapInArrow(frequencies(path), _FREQUENCIES)
    counted = found.repartition("piece", "spread").mapInArrow(count_pieces(path), "row long, doc_id long, n_bytes long, tokens long")
    return (
        counted.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
        .drop("row")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Which documents fit a context of ``limit`` tokens? Bytes and tokens of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    counts = token_counts(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
