"""Running totals over a large ordered set without funnelling a group into one task.

A plain ``Window.partitionBy(g).orderBy(x)`` sends every row of a group to one task, and one
group may hold a third of the table. Here the order key is first cut into buckets that are
non-decreasing in the key (quantile edges, or a hash prefix when the key is uniform). Per-bucket
totals form a small table whose prefix sums give each bucket its offset; the exact running
total inside a bucket comes from a window partitioned by (group, bucket), which is bounded by
the bucket size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.sources.storage import ensure_checkpoint_dir

_INF = float("inf")


def quantile_edges(df: DataFrame, col: str, n_buckets: int, relative_error: float | None = None) -> list[float]:
    """Approximate ``1/n .. (n-1)/n`` quantiles of ``col``, distinct and ascending.

    Only ``n_buckets - 1`` numbers reach the driver, whatever the size of ``df``.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = int(max(10000, 4 * n_buckets) if relative_error is None else math.ceil(1.0 / relative_error))
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q")).first()
    values = row["q"] or []
    return sorted({float(v) for v in values if v is not None and not math.isnan(v) and not math.isinf(v)})


def bucket_by_edges(df: DataFrame, col: str, edges: Sequence[float], out: str, singleton_edges: bool = False) -> DataFrame:
    """Add ``out``, the index of the interval of ``edges`` holding ``col`` (a binary search in the JVM).

    The index is non-decreasing in ``col``: NULL sorts first (bucket -1) and NaN last. With
    ``singleton_edges`` each edge value gets an interval of its own, so a value repeated many
    times never shares a bucket with its neighbours.
    """
    points = sorted(set(edges))
    if singleton_edges:
        points = sorted(set(points) | {math.nextafter(e, _INF) for e in points})
    splits = [-_INF] + [p for p in points if not math.isinf(p)] + [_INF]
    if len(splits) < 3:
        return df.withColumn(out, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    tmp = f"__{out}_x"
    staged = df.withColumn(tmp, F.coalesce(F.col(col).cast("double"), F.lit(0.0)))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"__{out}_b", handleInvalid="keep").transform(staged)
    return bucketed.withColumn(
        out, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.col(f"__{out}_b").cast("int"))
    ).drop(tmp, f"__{out}_b")


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    values: dict[str, Column],
    inclusive: bool = True,
    small_offsets: bool = False,
    with_totals: bool = False,
) -> DataFrame:
    """Add, for each name in ``values``, the running total of that value within ``by``.

    Rows are ordered by ``bucket`` and then ``order``; ``bucket`` must be non-decreasing in
    ``order`` within a group and ``order`` must be unique within a group. ``inclusive`` counts
    the current row. Set ``small_offsets`` when groups times buckets is known to be small, so the
    per-bucket offsets are broadcast instead of shuffled. ``with_totals`` also adds
    ``{name}_total``, the sum over the whole group.
    """
    by = list(by)
    staged = df.withColumns({f"__v_{n}": c for n, c in values.items()})
    per_bucket = staged.groupBy(*by, bucket).agg(*[F.sum(f"__v_{n}").alias(f"__b_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(c).alias(f"__k_{c}") for c in by],
        F.col(bucket).alias(f"__k_{bucket}"),
        *[F.coalesce(F.sum(f"__b_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in values],
        *(
            [F.sum(f"__b_{n}").over(Window.partitionBy(*by)).alias(f"{n}_total") for n in values]
            if with_totals
            else []
        ),
    )
    if small_offsets:
        offsets = F.broadcast(offsets)
    cond = F.col(bucket) == F.col(f"__k_{bucket}")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    joined = staged.join(offsets, cond, "inner").drop(*[f"__k_{c}" for c in by], f"__k_{bucket}")
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined.withColumns(
        {n: F.col(f"__o_{n}") + F.coalesce(F.sum(f"__v_{n}").over(within), F.lit(0)) for n in values}
    )
    return out.drop(*[f"__v_{n}" for n in values], *[f"__o_{n}" for n in values])


@contextmanager
def shuffles_in(spark: SparkSession, parts: int) -> Iterator[None]:
    """Shuffles that run inside have ``parts`` partitions each, which Spark does not merge by their bytes.

    Narrow rows compress so well that a merged partition holds millions of them. The session's own settings are
    restored afterwards.
    """
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def range_buckets(df: DataFrame, keys: Sequence[str], out: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``out``, the number of the range of ``keys`` that a row lies in; ranges ascend with the keys.

    Spark takes the borders from a small sample of every partition. The rows are written once to the
    checkpoint folder, so that all later steps see the same ranges. Rows with equal keys share a range;
    count them together first, or end ``keys`` with a unique column. Without ``n_ranges`` the ranges
    follow from the size of the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n_ranges, *keys) if n_ranges else df.repartitionByRange(*keys)
    return ranged.withColumn(out, F.spark_partition_id()).checkpoint()


def group_totals(df: DataFrame, by: Sequence[str], bucket: str, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each of ``values`` over the row's group; a group's rows meet one ``bucket`` at a time."""
    parts = df.groupBy(*by, bucket).agg(*[F.sum(c).alias(n) for n, c in values.items()])
    whole = Window.partitionBy(*by)
    totals = parts.select(*by, bucket, *[F.sum(n).over(whole).alias(n) for n in values])
    return df.join(totals, [*by, bucket])


def largest_before(df: DataFrame, bucket: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the largest ``value`` (a whole number) of all rows before this one in ascending ``order``; NULL for the first.

    ``order`` is unique and ``bucket`` holds ranges of it. The driver gets one number for each range.
    """
    ranges = df.groupBy(bucket).agg(F.max(value).alias("largest")).orderBy(bucket).collect()
    larger = lambda x, y: y if x is None else x if y is None else max(x, y)
    so_far = [None, *accumulate((r["largest"] for r in ranges), larger)]
    earlier = df.sparkSession.createDataFrame([(r[bucket], x) for r, x in zip(ranges, so_far)], f"{bucket} int, __earlier long")
    inside = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(F.broadcast(earlier), bucket).withColumn(out, F.greatest("__earlier", F.max(value).over(inside))).drop("__earlier")


def next_value(df: DataFrame, bucket: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the ``value`` of the row that follows in ascending ``order``; the last row gets that of the first.

    ``order`` is unique, ``bucket`` holds ranges of it, and no ``value`` is NULL. The driver gets one value for
    each range.
    """
    firsts = df.groupBy(bucket).agg(F.min_by(value, F.struct(*order)).alias("first")).orderBy(bucket).collect()
    following = [r["first"] for r in firsts[1:] + firsts[:1]]
    kind = df.schema[value].dataType.simpleString()
    after = df.sparkSession.createDataFrame([(r[bucket], x) for r, x in zip(firsts, following)], f"{bucket} int, __after {kind}")
    inside = Window.partitionBy(bucket).orderBy(*order)
    return df.join(F.broadcast(after), bucket).withColumn(out, F.coalesce(F.lead(value).over(inside), "__after")).drop("__after")


def value_positions(counts: DataFrame, bucket: str, positions: dict[str, list[int]]) -> dict[str, dict[int, float]]:
    """The values at 0-based ``positions`` of each feature's ascending values.

    ``counts`` has ``feature``, ``value`` and ``count``, the number of times that the value occurs, in
    ascending ranges ``bucket``. Sums of whole ranges tell which of them hold the positions; only the values of
    those are put in order.
    """
    wanted, found = [], {feature: {} for feature in positions}
    before: dict[str, int] = {}
    for row in counts.groupBy("feature", bucket).agg(F.sum("count").alias("n")).orderBy("feature", bucket).collect():
        start = before.get(row["feature"], 0)
        before[row["feature"]] = start + row["n"]
        inside = [p for p in positions.get(row["feature"], ()) if start <= p < start + row["n"]]
        wanted += [(row["feature"], row[bucket], start, p) for p in inside]
    if wanted:
        places = counts.sparkSession.createDataFrame(wanted, f"feature string, {bucket} int, start long, position long")
        ranges = counts.join(F.broadcast(places.select("feature", bucket, "start").distinct()), ["feature", bucket])
        upto = Window.partitionBy("feature", bucket).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = ranges.withColumn("end", F.col("start") + F.sum("count").over(upto)).drop("start")
        at = (F.col("position") < F.col("end")) & (F.col("position") >= F.col("end") - F.col("count"))
        for row in ranges.join(F.broadcast(places.drop("start")), ["feature", bucket]).where(at).collect():
            found[row["feature"]][row["position"]] = row["value"]
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles of each column, None for one without values; NULL and NaN don't count.

    Equal values are counted before they are put in order, and no task holds all distinct values.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("v"))
    counts = values.select("v.*").where("value is not null and not isnan(value)").groupBy("feature", "value").count()
    counts = range_buckets(counts, ["feature", "value"], "range")
    sizes = {row["feature"]: row["n"] for row in counts.groupBy("feature").agg(F.sum("count").alias("n")).collect()}
    places = {c: [(math.floor(p * (n - 1)), p * (n - 1)) for p in probabilities] for c, n in sizes.items()}
    positions = {c: sorted({p for low, at in pairs for p in (low, math.ceil(at))}) for c, pairs in places.items()}
    found = value_positions(counts, "range", positions)
    between = lambda low, high, share: low if low == high else low + (high - low) * share
    return {
        c: [between(found[c][low], found[c][math.ceil(at)], at - low) for low, at in places[c]] if c in places else None
        for c in columns
    }
