"""Filters over whole texts that leave every column of the kept rows as it is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(documents: DataFrame, keeps: Callable[[str | None], bool]) -> DataFrame:
    """The rows of ``documents`` whose ``text`` ``keeps`` accepts.

    Rows are judged where they are read, without a join, so null and repeated ids make no difference.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(map(keeps, batch.column("text").to_pylist()), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
