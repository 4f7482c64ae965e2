"""Packing of tokenised documents into training sequences of one fixed length.

Documents longer than a sequence are first cut into full windows. What is left of them, and the
short documents, go by best-fit decreasing: longest first, each into the open window that it fills
most tightly. A segment tree over the remaining capacities finds that window in a few steps. Every
map task packs what it reads, so no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.byte_bpe import load, tokenizer_file
from cardsentry.sources.tables import table_path

_WAITING = 64 << 20  # bytes of ids that a task holds before it packs them
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows that still have room, found by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.used = [0] * (2 * self.leaves)  # open windows below each node of the tree

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.open[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``, and that room."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: what follows lies under an ancestor's right sibling
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Window (from 0) and offset in it for each of ``lengths``, which lie in 1 .. ``capacity``."""
    places, windows, n = [(0, 0)] * len(lengths), OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = windows.take(lengths[i]) or (n, capacity)
        n += window == n
        places[i] = window, capacity - room
        if room > lengths[i]:
            windows.add(window, room - lengths[i])
    return places


def packed(path: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode, cut and place the documents of one map task."""
    names = [column.split()[0] for column in _SCHEMA.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = load(path).encode, np.array([end_id], "<u4").tobytes()
        sequence, step = TaskContext.get().partitionId() << 36, 4 * capacity
        full: list[tuple] = []
        rest: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                cut = len(ids) // step * step
                for at in range(0, cut, step):
                    full.append((doc_id, at // 4, capacity, ids[at : at + step], len(ids) // 4, sequence, 0))
                    sequence += 1
                if cut < len(ids):
                    rest.append((doc_id, cut // 4, (len(ids) - cut) // 4, ids[cut:], len(ids) // 4))
                    waiting += len(ids) - cut
                if len(full) >= 2048:
                    yield rows(full)
                    full = []
                if waiting >= _WAITING:
                    yield from placed(rest, sequence)
                    sequence, rest, waiting = sequence + len(rest), [], 0
        if full:
            yield rows(full)
        yield from placed(rest, sequence)

    def placed(rest: list[tuple], sequence: int) -> Iterator[pa.RecordBatch]:
        places = best_fit([piece[2] for piece in rest], capacity)
        found = [(*piece, sequence + window, offset) for piece, (window, offset) in zip(rest, places)]
        for at in range(0, len(found), 4096):
            yield rows(found[at : at + 4096])

    return run


def pack_documents(documents: DataFrame, path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of the tokenised ``documents`` with the sequence and the offset where each belongs.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Every document's ids are
    followed by ``end_id``. One row for each piece: ``start`` counts the document's ids before it,
    ``ids`` holds its ``length`` ids as little-endian 32-bit integers, ``doc_tokens`` counts the
    document's ids with the end id. The pieces of a sequence fill it without gaps from offset 0;
    what is left up to ``capacity`` is padding. A null or empty text is its end id alone. Rows with
    a null or repeated ``doc_id`` are packed like any other; an empty table gives no pieces.
    """
    return documents.select("doc_id", "text").mapInArrow(packed(path, capacity, end_id), _SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does each piece of each document stand in the training sequences of 1024 tokens?"""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_checksums(pack_documents(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
