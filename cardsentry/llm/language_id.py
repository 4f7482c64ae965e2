"""Language identification with a sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams, with document frequencies from the whole
labelled corpus. The weights are learned by follow-the-regularised-leader with an L1 and an L2
penalty, which leaves most of them at zero, and a temperature fitted on rows kept aside makes the
probabilities match how often the prediction is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.tables import table_path

BUCKETS = 1 << 16
ORDERS = 3  # n-grams of one to three characters
FIT_ROWS = 4000  # about as many labelled rows, spread evenly over the languages, fit the weights
UNKNOWN = "und"
_BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of n-grams occurs in a whole text, letter case aside."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), _BLOCK):
        part = codes[at : at + _BLOCK + ORDERS - 1].astype(np.uint64)
        grams = np.zeros(len(part), np.uint64)
        for order in range(1, min(ORDERS, len(part)) + 1):
            size = len(part) - order + 1
            grams = grams[:size] * np.uint64(0x100000001B3) + part[order - 1 :] + np.uint64(order)
            mixed = (grams[:_BLOCK] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's vector, of length 1."""
    counts = ngram_counts(text)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(float(np.sqrt(values @ values)), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_regularised_leader(
    rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, epochs: int = 4
) -> np.ndarray:
    """Weights by bucket and class from rows of class, buckets and values."""
    lead, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, used, values = rows[i]
            z, n = lead[used], squares[used]
            w = weights(z, n)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient * gradient
            lead[used] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[used] = grown
    return weights(lead, squares)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 121), key=loss))


@dataclass
class LanguageModel:
    """Languages, document-frequency weights, and class weights already divided by the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; a text without letters has none."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        used, values = tf_idf(text, self.idf)
        chance = softmax(values @ self.weights[used])
        return self.languages[int(chance.argmax())], float(chance.max())


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            held += ngram_counts(text) > 0
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_pydict({"bucket": used, "held": held[used]})


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a ``text`` and a ``lang``.

    All of them count for the document frequencies; at most about ``fit_rows`` different texts, chosen by a
    hash and evenly over the languages, fit the weights, and a fifth of these the temperature. Copies of a
    text count once there, however many there are. Without any labelled row the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    held = labelled.mapInArrow(_document_frequencies, "bucket long, held long").groupBy("bucket").sum("held").toPandas()
    frequency = np.zeros(BUCKETS)
    frequency[held["bucket"].to_numpy(np.int64)] = held["sum(held)"].to_numpy()
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 0.1
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))

    wanted = fit_rows / len(languages)
    share: Column = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, wanted / size).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tf_idf(text, idf) for text in batch.column("text").to_pylist()]
            columns = {"lang": batch.column("lang")}
            columns["used"] = pa.array([used.astype(np.int32) for used, _ in found], pa.list_(pa.int32()))
            columns["values"] = pa.array([values.astype(np.float32) for _, values in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_pydict(columns)

    sample = labelled.where(draw < share).dropDuplicates().mapInArrow(vectors, "lang string, used array<int>, values array<float>").toArrow()
    rows = [
        (languages.index(lang), used.values.to_numpy(), values.values.to_numpy().astype(float))
        for lang, used, values in zip(sample.column("lang").to_pylist(), sample.column("used"), sample.column("values"))
    ]
    order = np.random.default_rng(1).permutation(len(rows))
    aside, rest = [rows[i] for i in order[::5]], [rows[i] for i in np.delete(order, np.s_[::5])]
    weights = follow_regularised_leader(rest or aside, len(languages))
    scores = np.array([values @ weights[used] for _, used, values in aside]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights / temperature(scores, np.array([label for label, *_ in aside], int)))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``documents``.

    Only the whole ``text`` is looked at. A null text, or one without a letter, is ``und`` with score
    0, and so is every text under a model without languages. Rows with a null or repeated ``doc_id``
    are judged like any other; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is fixed by buckets and languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Rows kept from learning: those whose id falls into ``part`` of ``parts`` by its checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in, and how sure is that? A quarter is kept from learning."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    kept_aside = held_out(4, 2)
    model = fit(documents.where(~kept_aside))
    return identify(documents, model).select("doc_id", kept_aside.alias("held_out"), "lang_pred", "score")
