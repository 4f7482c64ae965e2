"""Byte-level BPE encoding of documents and decoding of their ids, over Arrow batches.

Encoding maps bytes to the characters of the vocabulary and keeps where in the text every token
starts; decoding reads the byte table in reverse. A token may hold part of a character only, so
ids decode to bytes, and slices of ids to text through a decoder that waits for the missing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.byte_bpe import SPLIT_PATTERN, load, stored_bytes, tokenizer_file
from cardsentry.sources.tables import table_path

_BATCH = 1024  # documents whose ids are handed over at a time

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32))


def character_starts(text: str, sizes: np.ndarray) -> np.ndarray:
    """Character of ``text`` in which each token starts, given the tokens' sizes in bytes."""
    first = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    return (np.cumsum(first) - 1)[np.cumsum(sizes) - sizes] if len(sizes) else sizes


def encoded(path: str, pattern: str, starts: bool) -> Step:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path, pattern)
        sizes = np.array([len(b) for b in bpe.token_bytes()], np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [np.frombuffer(bpe.encode(text), "<u4") for text in texts]
                columns = {"doc_id": part.column("doc_id"), "ids": _lists(ids)}
                if starts:
                    columns["starts"] = _lists([character_starts(t, sizes[i]) for t, i in zip(texts, ids)])
                yield pa.RecordBatch.from_pydict(columns)

    return run


def joined_bytes(ids: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that each list of ids stands for, put together without a step in Python for each id."""
    found = table.take(ids.flatten())  # holds the bytes of all lists, one after the other
    borders = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1, 4 * found.offset)
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offsets = borders[np.concatenate([[0], np.cumsum(lengths)])]
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), found.buffers()[2]])
    return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts


def decoded(path: str) -> Step:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(stored_bytes(path), pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                texts = joined_bytes(part.column("ids"), table)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    return run


def encode_documents(documents: DataFrame, path: str, pattern: str = SPLIT_PATTERN, starts: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``documents``, and ``starts`` if asked for.

    ``path`` names a vocabulary of byte strings with ranks, or one stored by the ``tokenizers``
    library. ``starts`` holds the character in which each token starts; tokens that share a
    character share its place. A null or empty text has no ids. Rows with a null or repeated
    ``doc_id`` are encoded like any other, further columns are left out, and an empty table gives
    no rows.
    """
    columns = "doc_id long, ids array<int>" + ", starts array<int>" * starts
    return documents.select("doc_id", "text").mapInArrow(encoded(path, pattern, starts), columns)


def decode_documents(encoded_documents: DataFrame, path: str) -> DataFrame:
    """The rows of ``encode_documents`` with the bytes that their ids stand for, in ``decoded``.

    Null ids decode to null, no ids to no bytes. Ids of a whole document decode to valid UTF-8; a
    slice may start or end inside a character (``byte_bpe.decode_slices`` puts those together).
    """
    starts = "starts" in encoded_documents.columns
    columns = "doc_id long, ids array<int>" + ", starts array<int>" * starts + ", decoded binary"
    return encoded_documents.select("doc_id", "ids", *["starts"] * starts).mapInArrow(decoded(path), columns)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Do ids, their places in the text and decoded texts stay the same from one release to the next? Digests of all three."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    ids = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), path, starts=True)
    digest = lambda numbers: F.sha2(F.concat_ws(",", F.col(numbers).cast("array<string>")), 256)
    return decode_documents(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        digest("starts").alias("starts_sha256"),
    )
