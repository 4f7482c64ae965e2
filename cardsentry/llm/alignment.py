"""Which tokens of two vocabularies stand for the same bytes of a text, and how typical each pairing is.

Both tokenise the same bytes, so an as-of merge finds for every token start the other side's token that
covers it; both directions together give all tokens that overlap. Where both start a token at the same
byte, a group ends and the next begins. How many documents pair two ids is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardsentry.llm.byte_bpe import ByteBpe, tokenizer_file
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

_BATCH = 1 << 20  # characters whose tokens are merged at a time
_SHARE = 1 << 25  # characters of the documents that look up the counts of their pairs together
_CACHED = 600_000  # pieces whose ids a worker keeps

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, share long, pairs array<long>, links array<int>"
)


class PieceBpe(dict):
    """Exact sentencepiece BPE, a piece at a time; holds the ids of each piece seen so far.

    No token of the vocabulary holds a space behind another character, so a text can be cut at such spaces.
    Every piece gets the space back that the library puts before a text. A piece that its tokens don't
    stand for byte for byte has no ids.
    """

    _CUT = re.compile("(?<=[^ ]) ")

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        tokens = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in token.lstrip("▁") for token in tokens):
            raise ValueError("only vocabularies whose tokens hold spaces at their start are supported")
        as_byte = lambda i, token: bytes([int(token[3:5], 16)]) if self.model.is_byte(i) else token.replace("▁", " ").encode()
        self.tokens = [as_byte(i, token) for i, token in enumerate(tokens)]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        ids = self.model.encode(piece) if piece else [self.model.piece_to_id("▁")]  # a text's last space
        exact = b"".join(map(self.tokens.__getitem__, ids)) == b" " + piece.encode()
        found = self[piece] = np.array(ids if exact else [], "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        pieces = self._CUT.split(text) if "  " in text or text[:1] == " " else text.split(" ")
        return b"".join(map(self.__getitem__, pieces))


class Side(NamedTuple):
    """The tokens of one vocabulary over the texts of a batch."""

    ids: np.ndarray
    document: np.ndarray
    start: np.ndarray  # byte of the batch


class Vocabularies:
    """Both tokenisers, and what their tokens stand for."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteBpe.from_json(path_a, plain=True), PieceBpe(path_b)
        tokens = self.a.token_bytes(), self.b.tokens
        self.sizes = [np.array([len(x) for x in t], np.int64) for t in tokens]
        # Every id as text, before a comma and before what else may follow it.
        self.shown = pa.array([f"{i}{mark}" for t, end in zip(tokens, "|;") for mark in ("," + end) for i in range(len(t))], pa.binary())

    def sides(self, texts: list[str | None]) -> list[Side]:
        """The tokens of both vocabularies for each text that both give back byte for byte, after a space."""
        texts = [text or "" for text in texts]
        encoded = [self.a.encode(" " + text) if text else b"" for text in texts], [self.b.encode(text) if text else b"" for text in texts]
        sides, exact = [], np.ones(len(texts), bool)
        wanted = np.array([len(text.encode()) + 1 if text else 0 for text in texts])
        for each, sizes in zip(encoded, self.sizes):
            ids = np.frombuffer(b"".join(each), "<u4").astype(np.int64)
            document = np.repeat(np.arange(len(texts)), [len(x) // 4 for x in each])
            exact &= np.bincount(document, sizes[ids], len(texts)) == wanted
            sides.append((ids, document, sizes))
        for side, (ids, document, sizes) in enumerate(sides):
            if not exact.all():
                ids, document = ids[exact[document]], document[exact[document]]
            sides[side] = Side(ids, document, np.cumsum(sizes[ids]) - sizes[ids])
        return sides


@lru_cache(maxsize=1)
def load(path_a: str, path_b: str) -> Vocabularies:
    """Both vocabularies, read once in each worker process."""
    return Vocabularies(path_a, path_b)


def covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token, the other side's token that covers the byte it starts with.

    Both sides fill the same bytes of the batch with a document, so the byte is the key of the document too.
    """
    others = pd.DataFrame({"start": others.start, "other": np.arange(len(others.ids))})
    return pd.merge_asof(pd.DataFrame({"start": tokens.start}), others, on="start")["other"].to_numpy()


def aligned(texts: list[str | None], known: Vocabularies) -> dict[str, list]:
    """The figures, groups and pairs of each text."""
    a, b = known.sides(texts)
    over_a, over_b = covering(a, b), covering(b, a)
    opens_a, opens_b = a.start == b.start[over_a], b.start == a.start[over_b]
    # Tokens that start together were found from both sides; they count once.
    link_a = np.concatenate([np.arange(len(a.ids)), over_b[~opens_b]])
    link_b = np.concatenate([over_a, np.flatnonzero(~opens_b)])
    n_b = len(known.sizes[1])
    pairs = len(known.sizes[0]) * n_b
    pair, links = np.unique(a.document[link_a] * pairs + a.ids[link_a] * n_b + b.ids[link_b], return_counts=True)
    owner, pair = np.divmod(pair, pairs)
    per_document = lambda document: np.bincount(document, minlength=len(texts))
    borders = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_a": per_document(a.document),
        "n_b": per_document(b.document),
        "n_groups": per_document(a.document[opens_a]),
        "n_links": per_document(a.document[link_a]),
        "groups_sha256": _group_digests(a, b, np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1, known, len(texts)),
        "pairs": pa.ListArray.from_arrays(borders, pair),
        "links": pa.ListArray.from_arrays(borders, links.astype(np.int32)),
    }


def _group_digests(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, known: Vocabularies, n_texts: int) -> list[str]:
    """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
    last_a, last_b = (np.append(np.diff(g), 1)[: len(g)] for g in (group_a, group_b))
    n_a, n_b = len(known.sizes[0]), len(known.sizes[1])
    # Ids of side b follow those of side a in their group.
    up_to_a, up_to_b = np.cumsum(np.bincount(group_a)), np.insert(np.cumsum(np.bincount(group_b)), 0, 0)
    place_a, place_b = np.arange(len(a.ids)) + up_to_b[group_a], np.arange(len(b.ids)) + up_to_a[group_b]
    shown = np.empty(len(a.ids) + len(b.ids), np.int64)
    shown[place_a], shown[place_b] = a.ids + n_a * last_a, 2 * n_a + b.ids + n_b * last_b
    text = known.shown.take(pa.array(shown))
    ends, data = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1), memoryview(text.buffers()[2] or b"")
    n_tokens = np.bincount(a.document, minlength=n_texts) + np.bincount(b.document, minlength=n_texts)
    borders = ends[np.insert(np.cumsum(n_tokens), 0, 0)].tolist()
    return [hashlib.sha256(data[at : end - 1]).hexdigest() if end > at else "" for at, end in zip(borders, borders[1:])]


def align_documents(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Figures, groups and distinct id pairs of every row of ``documents``.

    ``path_a`` names a byte-level vocabulary of the ``tokenizers`` library, ``path_b`` a sentencepiece BPE
    model. Texts are tokenised after one space, special strings in them as plain text. ``pairs`` holds an
    id of a times the size of vocabulary b plus an id of b, ``links`` how often the two overlap in the
    text. Rows with the same ``share`` lie in one file and hold a bounded amount of text. Null and empty texts, and
    those that a vocabulary can't give back byte for byte, have no tokens. Null and repeated ids make no
    difference, further columns are left out, and an empty table gives no rows.
    """

    names = [part.split()[0] for part in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(path_a, path_b)
        share, in_share = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False) + 1)
            parts = np.flatnonzero(np.diff(size // _BATCH, prepend=0, append=-1))
            for at, end in zip([0, *parts], [*parts, batch.num_rows]):
                if end > at:
                    part = batch.slice(at, end - at)
                    found = aligned(part.column("text").to_pylist(), known)
                    columns = {"doc_id": part.column("doc_id"), "share": np.full(len(part), share), **found}
                    yield pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names=names)
                    in_share += int(size[end - 1] - (size[at - 1] if at else 0))
                    if in_share >= _SHARE:
                        share, in_share = share + 1, 0

    return documents.select("doc_id", "text").mapInArrow(run, ALIGNED)


def pair_counts(per_share: DataFrame, n_b: int) -> DataFrame:
    """``pair``, the number of documents that hold it, and whether no other pair of its a id has more.

    The counts of a share are summed before the shuffle; an a id has at most as many pairs as
    vocabulary b has ids.
    """
    counts = per_share.groupBy("pair").agg(F.sum("count").alias("count")).withColumn("a", F.expr(f"pair div {n_b}"))
    most = F.max("count").over(Window.partitionBy("a"))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def _typical(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up what the pairs of each document of a share count."""
    counts = counts.sort_by("pair")
    pairs, links = (documents.column(c).combine_chunks() for c in ("pairs", "links"))
    row = np.searchsorted(counts.column("pair").to_numpy(), pairs.flatten().to_numpy())
    borders = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
    kept = documents.drop_columns(["share", "pairs", "links"])
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        worth = counts.column(column).to_numpy().astype(np.int64)[row] * links.flatten().to_numpy()
        sums = np.concatenate([[0], np.cumsum(worth)])
        kept = kept.append_column(name, pa.array(np.diff(sums[borders])))
    return kept


def typical_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How far do the tokens of two vocabularies agree in each document, and how typical are their pairings?"""
    path_a, path_b = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    folder = run_dir(spark, "alignment")
    align_documents(spark.read.parquet(table_path(tables_dir, "documents")), path_a, path_b).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    found.select("share", F.explode("pairs").alias("pair")).groupBy("share", "pair").count().write.parquet(f"{folder}/pairs")
    per_share = spark.read.parquet(f"{folder}/pairs")
    counts = pair_counts(per_share, SentencePieceProcessor(model_file=path_b).get_piece_size())
    looked_up = per_share.select("share", "pair").join(counts, "pair")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return found.groupBy("share").cogroup(looked_up.groupBy("share")).applyInArrow(_typical, columns)
