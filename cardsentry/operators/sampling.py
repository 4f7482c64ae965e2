"""Exact stratified train/test split and stable keys for keyless rows.

The split orders each class by a seeded md5 of the row key. Because md5 is uniform, the first
hex digits of the hash cut each class into equal buckets; the per-bucket counts (a small table)
locate the one boundary bucket per class, and in it the last test row. That row's hash and key then
tell test from train in a plain projection: no row is shuffled, and no class meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.ordering import group_totals, range_buckets, running_sums
from cardsentry.sources.schemas import KEY, LABEL, RAW_RECORD

TEST_SIZE = 0.2
SEED = 42


def class_quotas(counts: dict[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Test rows per class: ``n_test = ceil(test_size * n)``; train rows shared by largest remainder.

    Each class first gets ``floor(n_train * n_c / n)`` train rows; leftover train rows go one
    each to the largest fractional remainders, ties to the lower class. The rest are test rows.
    """
    n = sum(counts.values())
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"stratified split needs at least two rows per class; class {small} has fewer")
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    base, rema = {}, {}
    for c, k in counts.items():
        base[c], rema[c] = divmod(n_train * k, n)
    left = n_train - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return {c: counts[c] - base[c] for c in counts}


def split_hash(seed: int = SEED) -> F.Column:
    """Lower-case hex md5 of ``'{seed}:split:{txn_id}'``, the within-class order of the split."""
    return F.md5(F.concat(F.lit(f"{seed}:split:"), F.col(KEY).cast("string")))


def _prefix_digits(n_rows: int, rows_per_bucket: int | None) -> int:
    """Hex digits of the bucket prefix.

    By default about sqrt(n) buckets, so both the per-class window over bucket counts and the
    ranking of the one boundary bucket handle about sqrt(n) rows each.
    """
    target = math.sqrt(max(1, n_rows)) if rows_per_bucket is None else max(1, rows_per_bucket)
    return int(min(12, max(1, math.ceil(math.log(max(2, n_rows / target), 16)))))


def stratified_split(
    rows: DataFrame,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    label: str = LABEL,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class sizes; one row per input row.

    Within a class, rows are ordered by (md5 of ``'{seed}:split:{txn_id}'``, txn_id) and the
    first ``test quota`` of them are test rows. ``rows_per_bucket`` sizes the hash buckets
    (about sqrt(n) rows when not given); it changes the work per task, never the result.
    """
    hashed = split_hash(seed)
    staged = rows.select(label, KEY, hashed.alias("__h"))
    class_counts = {r[label]: r["n"] for r in staged.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(class_counts, test_size)
    digits = _prefix_digits(sum(class_counts.values()), rows_per_bucket)
    staged = staged.withColumn("__p", F.substring("__h", 1, digits))

    quota_col = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    per_bucket = staged.groupBy(label, "__p").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(label).orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("__cum", F.sum("__n").over(upto)).withColumn("__q", quota_col[F.col(label)])
    # The boundary bucket of a class is the first whose running count reaches the test quota;
    # it supplies the quota minus the rows of the buckets before it.
    first = (
        cum.filter(F.col("__cum") >= F.col("__q"))
        .groupBy(label)
        .agg(F.min(F.struct("__p", "__cum", "__n", "__q")).alias("__b"))
    )
    is_test = F.lit(False)
    for row in first.collect():
        bucket = row["__b"]
        need = bucket["__q"] - (bucket["__cum"] - bucket["__n"])
        if need > 0:
            inside = staged.filter((F.col(label) == row[label]) & (F.col("__p") == bucket["__p"]))
            last = inside.select("__h", KEY).orderBy("__h", KEY).limit(need).agg(F.max(F.struct("__h", KEY)).alias("m")).first()["m"]
            up_to = (hashed < last["__h"]) | ((hashed == last["__h"]) & (F.col(KEY) <= last[KEY]))
            is_test = is_test | ((F.col(label) == row[label]) & up_to)
    return rows.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def content_digest(df: DataFrame, content: Sequence[str], signed_zeros: bool = False) -> Column:
    """One value for each content: NULL equals NULL and NaN NaN, and -0.0 equals 0.0 unless ``signed_zeros``."""
    kinds = dict(df.dtypes)
    plain = [F.col(c) if signed_zeros or kinds[c] not in ("double", "float") else F.col(c) + F.lit(0.0) for c in content]
    filled = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in content])
    return F.unhex(F.sha2(F.concat_ws(",", filled, *[value.cast("string") for value in plain]), 256))


def with_distinct_keys(rows: DataFrame, identity: Sequence[str], bits: int = 63) -> DataFrame:
    """Add ``row_key``, a hash of the ``identity`` columns that no two rows share.

    Where different rows draw the same key, one keeps it and the others draw again, in an order that
    depends on nothing but their identities.
    """
    draw = F.xxhash64(*identity, "__turn").bitwiseAND(F.lit((1 << bits) - 1))
    keyed = rows.withColumn("__turn", F.lit(0)).withColumn("row_key", draw)
    own = F.struct("__turn", *identity)
    while True:
        shared = keyed.groupBy("row_key").agg(F.count("*").alias("__n"), F.min(own).alias("__first")).where("__n > 1").drop("__n")
        if shared.isEmpty():
            return keyed.drop("__turn")
        again = F.coalesce(F.col("__first") != own, F.lit(False))
        keyed = keyed.join(shared, "row_key", "left").withColumn("__turn", F.col("__turn") + again.cast("int"))
        keyed = keyed.withColumn("row_key", draw).drop("__first").checkpoint()


def derive_row_ids(
    rows: DataFrame,
    content: Sequence[str] | None = None,
    order_key: str = KEY,
    keep: Sequence[str] | None = None,
    signed_zeros: bool = False,
    bits: int = 63,
) -> DataFrame:
    """The ``keep`` columns (by default all) with ``copies``, ``dup_ordinal`` and ``row_key``, for rows of a keyless file.

    ``copies`` counts rows with the same content (see ``content_digest``) and
    ``dup_ordinal`` is the 0-based position of a row among them in ``order_key`` (file) order.
    ``row_key`` is a non-negative number of ``bits`` bits that no two rows share, made from the content and the
    ordinal, so it is stable under any partitioning or re-read. Only the digest and the kept columns are
    shuffled, and a group of copies is spread over ranges of ``order_key``, so even a group holding a
    third of all rows is numbered in bounded tasks.
    """
    digest = content_digest(rows, content or list(RAW_RECORD), signed_zeros)
    kept = list(rows.columns if keep is None else keep)
    staged = rows.select(*dict.fromkeys([*kept, order_key]), digest.alias("__digest"))
    ranged = range_buckets(staged, ["__digest", order_key], "__range")
    ranked = running_sums(ranged, ["__digest"], "__range", [order_key], {"__pos": F.lit(1)}, inclusive=True, with_totals=True)
    numbered = ranked.withColumn("dup_ordinal", (F.col("__pos") - 1).cast("int"))
    keyed = with_distinct_keys(numbered, ["__digest", "dup_ordinal"], bits)
    return keyed.select(*kept, F.col("__pos_total").cast("bigint").alias("copies"), "dup_ordinal", "row_key")


def leaked_test_rows(split: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Test rows of ``split`` whose features all equal those of train rows: ``txn_id``, label, ``train_copies``, ``train_frauds``.

    Rows meet by a digest of their features. One content may fill a third of the table: its rows are
    spread over ranges, whose counts are added up.
    """
    staged = split.select(KEY, label, "split", content_digest(split, features).alias("__digest"))
    ranged = range_buckets(staged, ["__digest", KEY], "__range")
    in_train = F.col("split") == "train"
    counts = {"train_copies": in_train.cast("long"), "train_frauds": (in_train & (F.col(label) == 1)).cast("long")}
    totals = group_totals(ranged, ["__digest"], "__range", counts)
    return totals.where((F.col("split") == "test") & (F.col("train_copies") > 0)).select(KEY, label, *counts)
