"""How certain is a model's F1? Bootstrap replicates by Poisson weights.

Drawing rows with replacement gives each row a number of copies that follows a Poisson distribution.
Here that number comes from a hash of the replicate and the transaction, so all models are judged on the
same draws, on any cluster. F1 needs no true negatives, which are nearly all rows: they take no part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import hash_int
from cardsentry.operators import metrics
from cardsentry.sources.schemas import KEY

_MOST = 12  # larger weights have a chance below the resolution of the draw


def poisson_weight(draw: Column) -> Column:
    """The smallest whole ``w`` whose Poisson distribution function, with mean 1, exceeds ``draw`` (0 to 1)."""
    chances = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(w + 1)) for w in range(_MOST + 1)]
    weight = F.when(draw < chances[0], 0)
    for w, chance in enumerate(chances[1:], 1):
        weight = weight.when(draw < chance, w)
    return weight.otherwise(_MOST + 1)


def replicate_f1(scored: DataFrame, replicates: int, seed: int, model: str = "model_name", label: str = "label") -> DataFrame:
    """``model``, ``replicate`` and its rounded ``f1``; a replicate in which nothing counts has no row."""
    fraud, flagged = F.col(label) == 1, metrics.above_cutoff()
    cells = {"tp": fraud & flagged, "fp": ~fraud & flagged, "fn": fraud & ~flagged}
    counts = scored.where(fraud | flagged).groupBy(KEY, model).agg(*[F.count_if(c).alias(name) for name, c in cells.items()])
    together = counts.groupBy(KEY).agg(F.collect_list(F.struct(model, *cells)).alias("cells"))  # as many as there are models
    drawn = together.select(KEY, "cells", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    draw = hash_int(seed, "boot", F.concat_ws(":", "replicate", KEY)) / F.lit(float(2**32))
    weighted = drawn.withColumn("draw", draw).withColumn("weight", poisson_weight(F.col("draw"))).where("weight > 0")
    sums = weighted.select("replicate", "weight", F.inline("cells")).groupBy(model, "replicate").agg(
        *[F.sum(F.col("weight") * F.col(name)).alias(name) for name in cells]
    )
    return metrics.with_rates(sums).select(model, "replicate", "f1")


def bootstrap_f1(scored: DataFrame, replicates: int = 1000, seed: int = 42, model: str = "model_name") -> DataFrame:
    """Each model's ``f1``, the bounds that hold 95 % of its replicates, and how often it would be chosen as the best.

    The highest f1 of a replicate wins, the first declared model on a tie; a replicate where every f1 is
    0 has no winner.
    """
    found = replicate_f1(scored, replicates, seed, model)
    order = Window.partitionBy("replicate").orderBy(F.desc("f1"), metrics.model_order(model), model)
    placed = found.withColumn("wins", ((F.row_number().over(order) == 1) & (F.col("f1") > 0)).cast("int"))
    spread = placed.groupBy(model).agg(F.sum("wins").alias("wins"), F.collect_list("f1").alias("found"))
    missing = F.array_repeat(F.lit(0.0), F.lit(replicates) - F.size("found"))  # replicates without a row have an f1 of 0
    ascending = F.array_sort(F.concat(missing, "found"))
    cut = max(1, replicates // 40)
    bounds = spread.select(model, "wins", ascending[cut - 1].alias("low"), ascending[max(0, replicates - cut - 1)].alias("high"))
    whole = metrics.binary_metrics(scored, [model]).select(model, "f1")
    value = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return whole.join(bounds, model, "left").select(
        model, "f1", value("low").alias("f1_low"), value("high").alias("f1_high"), (value("wins") / replicates).alias("win_share")
    )
