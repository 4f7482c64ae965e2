"""Small documents for the text operators, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

# Made up for the tests: white space of all kinds, scripts, emoji, control characters, special strings.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Don't stop  here, it's 12345 o'clock!\r\n\r\n  Next line 　end ",
    "naïve 你好 \U0001f600\U0001f468‍\U0001f469 السلام x\x00y\x1cz ́",
    "before<|endoftext|>after <|endoftext|>",
    "a " * 3000 + "b" * 5000 + "\n" * 50,
]
# Names that the operators use for columns of their own.
CLASHING = ["row", "piece", "score", "count", "digest", "component", "word", "family", "words", "ids"]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """``rows`` as documents with further columns whose names clash."""
    schema = "doc_id long, text string" + "".join(f", `{name}` string" for name in CLASHING)
    return spark.createDataFrame([(*row, *CLASHING) for row in rows], schema)


@pytest.fixture
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Odd texts, a repeated row and a row without an id."""
    return [*enumerate(ODD_TEXTS), (4, ODD_TEXTS[4]), (None, "no id here")]
