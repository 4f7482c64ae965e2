"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables,
and returns a DataFrame. ``run`` writes every result as Parquet and reads it back for the next stage,
so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import near_duplicates, packing, quality, toxicity
from cardsentry.llm.byte_bpe import tokenizer_file
from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

NEAR_COPY = 80  # percent of the shingles of two documents that near copies have in common
NEAR_COPY_BANDS = 48  # at exactly that similarity, all bands miss a pair with a chance of 15 in 100,000

ROW = "_number_of_row"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DOCUMENTS_AT_ONCE = 1000  # a task and its Python worker both hold a batch of whole documents, coming and going


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones among them, doesn't reject.

    Null and empty texts give no evidence and stay; repeated rows are judged alike.
    """
    model = toxicity.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return toxicity.keep_ordinary(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule; null and empty texts don't, and repeated rows are judged alike."""
    return quality.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the first, as they lie in the files.

    Only texts make copies. Rows that share an id but not their text are different documents, and copies
    without an id are still copies. So each row gets a number of its own, written before it is used.
    """
    path = run_dir(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), NEAR_COPY, NEAR_COPY_BANDS)
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the tokenised documents, placed in sequences of 1024 tokens; null and empty texts are one end token."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass the ``documents`` table through all stages and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, DOCUMENTS_AT_ONCE)
    try:
        for number, (name, stage) in enumerate(STAGES):
            path = f"{folder}/{number}-{name.replace(' ', '-')}"
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
