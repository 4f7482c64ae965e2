"""Reading raw tables by path, with the schema checked by column name before any row is read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.sampling import derive_row_ids
from cardsentry.sources.schemas import KEY, RAW_SCHEMA, REQUEST_SCHEMA

# Source types that can be read losslessly (or by exact widening) as each target type.
_READABLE_AS = {
    T.LongType(): (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType(): (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType(): (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.BooleanType(): (T.BooleanType,),
    T.StringType(): (T.StringType,),
    T.TimestampType(): (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatchError(ValueError):
    """A required column is missing or has a type that cannot be read as the expected one."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, in schema order, cast to their types.

    Raises ``SchemaMismatchError`` when a column is absent or its type cannot be read as the
    expected one. Only the file footer is consulted, so this fails before any row is scanned.
    Extra columns are ignored and a reordered file is never read by position.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
            continue
        readable = _READABLE_AS.get(field.dataType)
        got = actual[field.name]
        if readable is not None and not isinstance(got, readable):
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
        elif readable is None and got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_checked(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", what: str | None = None) -> DataFrame:
    """Read a Parquet or headered CSV dataset and conform it to ``schema`` by column name.

    For CSV the header is read first and the typed schema is built in header order, so a file
    whose columns are reordered is parsed correctly rather than silently swapped.
    """
    what = what or path
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema, what)
    if fmt == "csv":
        header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        wanted = {f.name: f.dataType for f in schema.fields}
        missing = [n for n in wanted if n not in header]
        if missing:
            raise SchemaMismatchError(f"{what}: missing column(s) {', '.join(missing)}")
        in_file_order = T.StructType([T.StructField(n, wanted.get(n, T.StringType())) for n in header])
        df = (
            spark.read.schema(in_file_order)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return df.select([F.col(f.name).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw labelled transactions ``txn_id, Time, V1..V28, Amount, Class``, matched by name.

    Values pass through unchanged: NULL, NaN, infinities, negative amounts, late and repeated
    rows are all kept; judging them is the job of ``validate_transactions``.
    """
    if fmt == "csv" and KEY not in spark.read.option("header", True).csv(path).columns:
        keyless = T.StructType([f for f in RAW_SCHEMA.fields if f.name != KEY])
        return with_content_keys(read_checked(spark, path, keyless, fmt, what="transactions"))
    return read_checked(spark, path, RAW_SCHEMA, fmt, what="transactions")


def with_content_keys(rows: DataFrame) -> DataFrame:
    """Give rows without a key a ``txn_id`` made from their content and a number among equal rows.

    The same rows get the same keys in any order and under any file layout, and no two rows share one.
    """
    numbered = rows.withColumn("__line", F.monotonically_increasing_id())  # tells copies apart, in no special order
    keyed = derive_row_ids(numbered, rows.columns, "__line", rows.columns, signed_zeros=True)
    return keyed.select(F.col("row_key").alias(KEY), *rows.columns)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw scoring requests ``request_id, received_at, body`` from Parquet."""
    return read_checked(spark, path, REQUEST_SCHEMA, "parquet", what="score requests")
