"""Toxicity by compression distance: which of two dictionaries shortens a text's windows more?

One zstandard dictionary is trained on ordinary text, another on what sets toxic texts apart: words
that recur in them and never stand in ordinary ones. Each window, a word, is compressed with both.
Windows that shrink far more under the toxic dictionary count as evidence, by weights that are
calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.filtering import keep_rows
from cardsentry.llm.language_id import held_out
from cardsentry.sources.tables import table_path

FIT_ROWS = 3000  # labelled documents of each class, about, that dictionaries and weights are learned from
RECURRING = 0.02  # share of toxic texts in which a word must stand to set them apart
_LENGTHS = 16  # longer windows count as this many bytes
_CACHED = 600_000
_TAIL = b"-" * 32  # a window is never matched in its last bytes, so each gets the same tail


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves if they are too few to train one."""
    samples = [text[at : at + 400] for text in texts for at in range(0, len(text), 400)]
    try:
        return zstandard.train_dictionary(size, [s for s in samples if len(s) >= 8], level=3, d=6, k=32).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass
class ToxicityModel:
    """Two dictionaries, and the evidence of each pair of compressed lengths."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(_LENGTHS * _LENGTHS))
    bias: float = 0.0

    def __post_init__(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.tools: tuple | None = None

    def __getstate__(self) -> tuple:
        return self.ordinary, self.toxic, self.weights, self.bias

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def lengths(self, word: bytes) -> int:
        """Bytes that a window takes under either dictionary, as one number."""
        if self.tools is None:
            ordinary, toxic = _compressor(self.ordinary), _compressor(self.toxic)
            self.tools = ordinary.compress, toxic.compress, len(ordinary.compress(_TAIL)), len(toxic.compress(_TAIL))
        ordinary, toxic, least_ordinary, least_toxic = self.tools
        window = b" " + word + b" " + _TAIL
        pair = len(ordinary(window)) - least_ordinary, len(toxic(window)) - least_toxic
        return sum(min(max(n, 0), _LENGTHS - 1) * scale for n, scale in zip(pair, (_LENGTHS, 1)))

    def windows(self, text: str | None) -> list[int]:
        """The different pairs of lengths among the windows of a whole text."""
        found = set()
        for word in set((text or "").encode().lower().split()):
            if (pair := self.seen.get(word)) is None:
                if len(self.seen) >= _CACHED:
                    self.seen.clear()
                pair = self.seen[word] = self.lengths(word)
            found.add(pair)
        return sorted(found)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.windows(text)].sum(), -50, 50))))


def dictionaries(toxic: list[bytes], ordinary: list[bytes], plain: set[bytes]) -> ToxicityModel:
    """Dictionaries of ordinary text and of the words that recur in toxic texts but aren't ``plain``."""
    recurring = Counter(word for text in toxic for word in set(text.split()) - plain)
    apart = [b" ".join(word for word in text.split() if recurring[word] > max(1, RECURRING * len(toxic))) for text in toxic]
    return ToxicityModel(_dictionary(ordinary, 62 << 10), _dictionary([b" " + a + b" " for a in apart if a], 2 << 10))


def learn(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Train the dictionaries on half of the texts and calibrate the weights on the other half.

    ``toxic_share`` is the share of toxic texts among all, which the sample need not have.
    """
    bad, good = ([text.encode().lower() for text in texts] for texts in (toxic, ordinary))
    plain = {word for text in good for word in text.split()}
    rest = [[text for i, text in enumerate(texts) if i % 2] for texts in (bad, good)]
    model = dictionaries(*rest, plain)

    rows = [(text, label) for texts, label in ((bad, 1), (good, 0)) for text in texts[::2]]
    seen = np.zeros((len(rows), len(model.weights)))
    for i, (text, _) in enumerate(rows):
        seen[i, model.windows(text.decode())] = 1
    labels = np.array([label for _, label in rows], float)
    if 0 < labels.sum() < len(labels):
        importance = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
        model.weights, model.bias = _logistic(seen, labels, importance)
    else:
        model.bias = 5.0 if len(labels) and labels.all() else -5.0
    return model


def _logistic(seen: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps; the constant is not penalised."""
    x = np.hstack([seen, np.ones((len(seen), 1))])
    ridge = np.diag([penalty] * seen.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (chance - labels)) + ridge @ w
        curve = (x * (importance * chance * (1 - chance) + 1e-6)[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the ``documents`` that ``labels`` marks as ``toxic`` 1 or 0.

    About ``fit_rows`` documents of each class, chosen by a hash of their ids, are read on the driver.
    Without labels of a class, every text scores alike.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, fit_rows / max(1, sizes.get(1, 0))).otherwise(fit_rows / max(1, sizes.get(0, 0)))
    chosen = labels.where(draw < share)  # about 2 * fit_rows short rows, whatever the input
    texts: tuple[list[str], list[str]] = [], []
    for text, toxic in documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toLocalIterator():
        texts[toxic].append(text or "")
    return learn(sorted(texts[1]), sorted(texts[0]), sizes.get(1, 0) / max(1, sum(sizes.values())))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic texts) of every row of ``documents``.

    The whole ``text`` counts and nothing else; a null counts as empty and gets the score of a text
    without evidence. Rows with a null or repeated ``doc_id`` are scored like any other; an empty
    table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_ordinary(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``limit``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return keep_rows(documents, lambda text: shared.value.score(text) < limit)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are toxic? Labels of a fifth of the ids are kept from learning."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    kept_aside = held_out(5, 0)
    model = fit(documents, spark.read.parquet(table_path(tables_dir, "labels")).where(~kept_aside))
    scored = score_documents(documents, model)
    return scored.select("doc_id", kept_aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
