"""What changes from one stream or table to the next: feature distributions and arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.ordering import largest_before, range_buckets, running_sums


def feature_shift(train: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each feature both medians and ``shift``, the largest gap between the two cumulative distributions.

    One row per feature, with ``n_train`` and ``n_requests``, the sizes of the sides. Equal
    values of a feature are counted first; running counts over ranges of its values then give medians and
    gaps of all features together. An empty side has no median, and nothing to compare with.
    """

    def values(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return df.select(F.inline(pairs)).select("feature", "value", *[F.lit(int(side == s)).alias(s) for s in ("train", "current")])

    counts = values(train, "train").unionByName(values(current, "current")).groupBy("feature", "value")
    counts = range_buckets(counts.agg(F.sum("train").alias("train"), F.sum("current").alias("current")), ["feature", "value"], "range")
    upto = {f"{side}_upto": F.col(side) for side in ("train", "current")}
    run = running_sums(counts, ["feature"], "range", ["value"], upto, with_totals=True)

    def median(side: str) -> Column:
        end, n = F.col(f"{side}_upto"), F.col(f"{side}_upto_total")
        at = lambda position: F.max(F.when((end > position) & (end - F.col(side) <= position), F.col("value")))
        return (at(F.floor((n - 1) / 2)) + at(F.ceil((n - 1) / 2))) / 2

    share = lambda side: F.try_divide(F.col(f"{side}_upto"), F.col(f"{side}_upto_total"))
    return run.groupBy("feature").agg(
        F.first("train_upto_total").alias("n_train"),
        F.first("current_upto_total").alias("n_requests"),
        median("train").alias("train_median"),
        median("current").alias("request_median"),
        F.max(F.abs(share("train") - share("current"))).alias("shift"),
    )


def late_arrivals(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Requests per hour (UTC) of ``received_at``, how many came after a later one, and the longest delay in seconds.

    A request arrives with its first delivery, the lowest ``delivery_no``; each ``request_id`` counts once, and one
    missing from either table not at all.
    """
    first = deliveries.groupBy("request_id").agg(F.min("delivery_no").alias("arrival"))
    once = requests.select("request_id", F.unix_micros("received_at").alias("received")).dropDuplicates(["request_id"])
    arrived = range_buckets(once.join(first, "request_id"), ["arrival"], "range")
    seen = largest_before(arrived, "range", "arrival", "received", "latest")
    delay = F.greatest(F.lit(0), F.coalesce(F.col("latest") - F.col("received"), F.lit(0)))
    hours = seen.withColumn("delay", delay).groupBy(F.window(F.timestamp_micros("received"), "1 hour").alias("hour"))
    counts = hours.agg(F.count("*").alias("n_requests"), F.count_if(F.col("delay") > 0).alias("n_late"), (F.max("delay") / 1e6).alias("max_delay_s"))
    return counts.select(F.col("hour.start").alias("hour_start"), "n_requests", "n_late", "max_delay_s")
