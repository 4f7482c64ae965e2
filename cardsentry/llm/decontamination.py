"""Training documents that hold passages of a benchmark, found with suffix arrays.

The words of the documents a task reads form shards. A shard's suffixes, the places where its texts can
be read on from, are sorted by the words that follow; every suffix of a benchmark item is then looked
up by binary search. Equal beginnings lie next to each other, so one search finds all copies of a
passage in the shard, however common it is, and neighbouring finds join to the longest verbatim match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

WINDOW = 10  # words in a row that count as a benchmark passage
SHARD = 1 << 21  # words of a suffix array, but for a single longer document
TEST_BYTES = 8 << 20  # benchmark text that is looked up at a time, and so held by the driver and each task
_TEXT = 1 << 22  # bytes of a text that are cut into words at a time

MATCHES = "array<struct<item_id: long, start: long, length: long>>"

# What becomes of each byte: A-Z turn into a-z; 0-9, a-z and all of a longer character stay; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, a block of a few megabytes at a time."""
    plain, at = (text or "").encode().translate(_WORD_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + _TEXT)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` whole numbers from ``starts[i]`` on, for each i."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def sort_keys(columns: Iterator[np.ndarray], bits: int) -> list[np.ndarray]:
    """As few whole numbers for each row as hold its columns; they sort as the columns do."""
    keys, room = [], 0
    for column in columns:
        if room < bits:
            keys.append(np.zeros(len(column), np.int64))
            room = 63
        keys[-1] = keys[-1] << bits | column
        room -= bits
    return keys


def rows_before(keys: list[np.ndarray], wanted: list[np.ndarray], or_equal: bool) -> np.ndarray:
    """How many of the sorted ``keys`` come before each wanted one (or equal it): a binary search for all at once."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        less, same = np.zeros(len(low), bool), unsure.copy()
        for key, want in zip(keys, wanted):
            found = key[np.minimum(middle, len(key) - 1)]
            less |= same & (found < want)
            same &= found == want
        on = less | same if or_equal else less
        low, high = np.where(on, middle + 1, low), np.where(unsure & ~on, middle, high)
    return low


class TestSuffixes:
    """The places of benchmark items from which a whole window can be read, each distinct window once."""

    __test__ = False  # not a test case

    def __init__(self, item_ids: list[int | None], texts: list[str | None], window: int) -> None:
        self.item_ids, self.vocabulary, self.window = item_ids, {}, window
        number = lambda word: self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        items = [np.array([number(w) for block in words(text) for w in block], np.int64) for text in texts]
        sizes = np.array([len(item) for item in items], np.int64)
        self.bits = len(self.vocabulary).bit_length() + 1
        lengths = np.minimum(sizes, window)
        places = np.where(sizes > 0, sizes - lengths + 1, 0)
        starts, item = spread(np.cumsum(sizes) - sizes, places), np.repeat(np.arange(len(items)), places)
        length = lengths[item]
        ids = np.concatenate([*items, np.zeros(window, np.int64)])

        def keys(beyond: int) -> list[np.ndarray]:
            return sort_keys((np.where(k < length, ids[starts + k], beyond) for k in range(window)), self.bits)

        first, last = keys(0), keys((1 << self.bits) - 1)
        order = np.lexsort((item, *first[::-1]))
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in first:
            new[1:] |= np.diff(key[order]) != 0
        self.first, self.last = ([key[order][new] for key in side] for side in (first, last))
        self.length = length[order][new]
        group = np.cumsum(new) - 1
        once = new | np.insert(np.diff(item[order]) != 0, 0, True)[: len(order)]  # an item may repeat a window
        self.items, self.n_items = item[order][once], np.bincount(group[once], minlength=len(self.length))
        self.items_at = np.cumsum(self.n_items) - self.n_items
        self.shortest = int(self.length.min(initial=window))

    def ids(self, text: str | None) -> np.ndarray:
        """The number of each word of a text; 0 for words that no item has."""
        found = [np.fromiter(map(self.vocabulary.get, block, repeat(0)), np.int32, len(block)) for block in words(text)]
        return np.concatenate(found) if found else np.empty(0, np.int32)

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and length of all longest matches in a shard, sorted by start."""
        ids = np.concatenate([ids, np.zeros(self.window, np.int32)]).astype(np.int64)
        unknown = np.flatnonzero(ids == 0)
        known = np.diff(unknown, prepend=-1) - 1  # in front of each unknown word
        suffixes = spread(unknown - known, np.maximum(known - self.shortest + 1, 0))  # others can't hold a window
        keys = sort_keys((ids[np.minimum(suffixes + k, len(ids) - 1)] for k in range(self.window)), self.bits)
        order = np.lexsort(keys[::-1])
        keys = [key[order] for key in keys]
        low = rows_before(keys, self.first, or_equal=False)
        copies = rows_before(keys, self.last, or_equal=True) - low
        at, window = suffixes[order][spread(low, copies)], np.repeat(np.arange(len(copies)), copies)
        shared = self.n_items[window]
        item, start = self.items[spread(self.items_at[window], shared)], np.repeat(at, shared)
        end = start + np.repeat(self.length[window], shared)
        order = np.lexsort((start, item))
        item, start, end = item[order], start[order], end[order]
        opens = np.ones(len(item), bool)
        opens[1:] = (np.diff(item) != 0) | (np.diff(start) != 1)
        closes = np.append(opens[1:], True)[: len(item)]
        item, start, length = item[opens], start[opens], end[closes] - start[opens]
        order = np.lexsort((item, start))
        return item[order], start[order], length[order]


def _matched(suffixes: TestSuffixes, texts: list[str | None]) -> tuple[np.ndarray, pa.ListArray]:
    """Number of words and the matches of each text."""
    found, sizes, lists, waiting = [], [], [], 0
    none = np.zeros(1, np.int32)  # parts the documents of a shard

    def finish() -> None:
        lengths = np.array([len(f) for f in found], np.int64)
        sizes.append(lengths)
        borders = np.cumsum(lengths + 1) - lengths - 1
        item, start, length = suffixes.matches(np.concatenate([x for f in found for x in (f, none)]))
        document = np.searchsorted(borders, start, "right") - 1
        ids = pa.array([suffixes.item_ids[i] for i in item.tolist()], pa.int64())
        rows = pa.StructArray.from_arrays([ids, pa.array(start - borders[document]), pa.array(length)], names=["item_id", "start", "length"])
        lists.append(pa.ListArray.from_arrays(np.searchsorted(document, np.arange(len(found) + 1)).astype(np.int32), rows))
        found.clear()

    for text in texts:
        found.append(suffixes.ids(text))
        waiting += len(found[-1])
        if waiting >= SHARD:
            finish()
            waiting = 0
    if found:
        finish()
    return np.concatenate(sizes), pa.concat_arrays(lists)


def _test_blocks(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The distinct items in blocks of about ``TEST_BYTES``; at least one, which may be empty."""
    items = benchmark.select("item_id", "text").distinct()
    n_blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / TEST_BYTES)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        yield TestSuffixes(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), window)


def _for_each_block(documents: DataFrame, benchmark: DataFrame, window: int, schema: str, judge: Callable) -> DataFrame:
    """Pass ``documents`` through ``judge`` once for each block of the benchmark."""
    spark, folder = documents.sparkSession, None
    for number, suffixes in enumerate(_test_blocks(benchmark, window)):
        if number:  # a task holds one block at a time
            folder = folder or run_dir(spark, "decontamination")
            documents.write.parquet(f"{folder}/{number}")
            documents = spark.read.parquet(f"{folder}/{number}")
        held = spark.sparkContext.broadcast(suffixes)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield judge(batch, *_matched(held.value, batch.column("text").to_pylist()))

        documents = documents.mapInArrow(run, schema)
    return documents


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``matches`` of every row of ``documents``.

    Words are runs of digits, a-z (A-Z count as these) and characters beyond ASCII. A match is the longest
    stretch of words, all windows of which stand in one item: its ``item_id``, the word it starts with,
    from 0, and its number of words. A window has ``window`` words, or all of a shorter item. Null and empty
    texts have no words and match nothing, in either table. Rows with null or repeated ids are judged like
    any other; equal items count once, an item without an id matches with a null ``item_id``. Further columns are ignored. No
    documents give no rows, no items no matches.
    """

    def judge(batch: pa.RecordBatch, sizes: np.ndarray, found: pa.ListArray) -> pa.RecordBatch:
        old = batch.column("matches")
        if len(old.flatten()):
            found = pa.array([a + b for a, b in zip(old.to_pylist(), found.to_pylist())], found.type)
        columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(sizes), "matches": found}
        return pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id long, text string, n_words long, matches {MATCHES}"
    rows = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    return _for_each_block(rows, benchmark, window, schema, judge)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents``, with all their columns, that hold no passage of ``benchmark``.

    Odd rows are judged as in ``benchmark_passages``; null and empty texts stay.
    """

    def judge(batch: pa.RecordBatch, sizes: np.ndarray, found: pa.ListArray) -> pa.RecordBatch:
        return batch.filter(pa.array(found.value_lengths().to_numpy(zero_copy_only=False) == 0))

    return _for_each_block(documents, benchmark, window, documents.schema, judge)


def covered_words(matches: Column) -> Column:
    """Words of a document that lie in any of its ``matches``, which may overlap."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("until"))
    add = lambda so_far, span: F.struct(
        (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["until"]))).alias("words"),
        F.greatest(so_far["until"], span["end"]).alias("until"),
    )
    return F.aggregate(spans, none, add, lambda total: total["words"])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents would leak benchmark items into training, and how much of each?"""
    documents, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    found = benchmark_passages(documents, benchmark)
    items = F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    found = found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
