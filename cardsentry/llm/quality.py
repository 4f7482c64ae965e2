"""Quality rules that run as a short-circuit cascade.

A document is dropped at the first rule that rejects it. On a sample, every rule is timed and its
rejections are counted; the rules then run by rejections per second, so that cheap and effective
ones spare the others. The order decides how long a run takes, never which documents are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.filtering import keep_rows
from cardsentry.sources.tables import table_path

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000


class Measured:
    """What the rules look at in one text; each figure is worked out when first asked for."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that stand in a window of three words found at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        found = Counter(windows)
        if len(found) == len(windows):
            return 0
        total = covered = 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                total += at + 3 - max(at, covered)
                covered = at + 3
        return total

    @cached_property
    def n_exclaimed(self) -> int:
        """Doubled exclamation marks."""
        return self.text.count("!!")


Rule = tuple[str, Callable[[Measured], bool]]

#: Every document must pass these.
BASE_RULES: list[Rule] = [
    ("too few words", lambda d: d.n_words < 50),
    ("repeats itself", lambda d: 100 * d.n_repeat_words > 50 * d.n_words),
]
#: Each rejects texts that are plainly not prose; ordinary prose stays far from the limits.
PROSE_RULES: list[Rule] = [
    ("too many symbols", lambda d: 10 * d.n_symbols > 3 * d.n_words),
    ("shouts", lambda d: 10 * d.n_exclaimed > 3 * d.n_words),
    ("same lines again", lambda d: 2 * d.n_dup_lines > len(d.lines)),
    ("odd word lengths", lambda d: not 2 * d.n_words <= d.word_chars <= 20 * d.n_words),
]


def timed(rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for i, (_, rejects) in enumerate(rules):
                    began, measured = time.perf_counter(), Measured(text)
                    rejected[i] += rejects(measured)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "spent": spent, "rejected": rejected})

    return run


def by_rejections_per_second(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order in which to run them, from about ``sample_rows`` rows, measured where they are read."""
    sample = documents.select("text").sample(min(1.0, sample_rows / max(1, documents.count())), seed=1)
    figures = sample.mapInArrow(timed(rules), "rule long, spent double, rejected long").groupBy("rule").sum("spent", "rejected").collect()
    gain = {rule: rejected / max(spent, 1e-9) for rule, spent, rejected in figures}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0))]


def rejected_by(measured: Measured, rules: Sequence[Rule]) -> str | None:
    """The first rule that rejects a text; later ones are not looked at."""
    return next((name for name, rejects in rules if rejects(measured)), None)


def judged(rules: Sequence[Rule], measures: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures: dict[str, list] = {name: [] for name in measures}
            verdicts = []
            for text in batch.column("text").to_pylist():
                measured = Measured(text)
                verdicts.append(rejected_by(measured, rules))
                for name in measures:
                    figures[name].append(getattr(measured, name))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            columns |= {name: pa.array(values, pa.int64()) for name, values in figures.items()}
            yield pa.RecordBatch.from_pydict(columns | {"rejected_by": pa.array(verdicts, pa.string())})

    return run


def judge_documents(documents: DataFrame, rules: Sequence[Rule] | None = None, measures: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` of every row of ``documents``, the ``measures`` asked for, and ``rejected_by``.

    ``rejected_by`` names the first rule that rejects the text, or is null for a text to keep. Other
    columns are ignored. A null or empty text has no words, so it is rejected; rows with a null or
    repeated ``doc_id`` are judged like any other, and an empty table gives no rows.
    """
    documents = documents.select("doc_id", "text")
    ordered = by_rejections_per_second(documents, rules or BASE_RULES + PROSE_RULES)
    columns = "doc_id long" + "".join(f", {name} long" for name in measures) + ", rejected_by string"
    return documents.mapInArrow(judged(ordered, measures), columns)


def keep_passing(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The rows of ``documents`` that no rule rejects, with all their columns."""
    ordered = by_rejections_per_second(documents, rules or BASE_RULES + PROSE_RULES)
    return keep_rows(documents, lambda text: rejected_by(Measured(text), ordered) is None)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are prose worth training on, and what do the basic measures say?"""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge_documents(spark.read.parquet(table_path(tables_dir, "documents")), measures=measures)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *measures, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
