"""How the stages of the corpus pipeline are run."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_get_documents_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    spark.range(3500).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, tables_dir: docs.mapInArrow(sizes, "rows long"))])
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    rows = [row.rows for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(rows) == 3500 and max(rows) <= 1000
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
