"""Which features does a saved linear model rely on?

A feature's values are shuffled by handing each row the value of the next one in a hashed order. How
much worse the model then ranks the frauds tells what the feature is worth to it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.metrics import roc_auc
from cardsentry.operators.ordering import next_value, range_buckets, shuffles_in
from cardsentry.operators.scoring import LinearArtifact
from cardsentry.sources.schemas import FEATURES, KEY, LABEL

# Every transaction has a score for each shuffled feature; a partition gets about this many of them.
SCORES_PER_PART = 500_000


def feature_importance(rows: DataFrame, model: LinearArtifact, seed: int = 42) -> DataFrame:
    """``feature``, ``model_auc``, ``shuffled_auc`` and ``importance``, their difference, for every feature.

    ``rows`` are valid transactions with ``Hour``. The figures are NULL if they lack either class. A
    feature that the model doesn't use has importance 0.
    """
    values = model.feature_values(F.col("Amount"), F.col("Hour"))
    contributions = F.array(*[F.lit(w) * values[name] for name, w in zip(model.feature_names, model.coefficients)])
    order = F.md5(F.concat(F.lit(f"{seed}:shuffle:"), F.col(KEY).cast("string")))
    # One ranking with every feature in place, then one for each feature; the terms are added in the model's order.
    which = F.explode(F.sequence(F.lit(-1), F.lit(len(model.feature_names) - 1))).alias("at")
    terms = F.transform("own", lambda term, i: F.when(i == F.col("at"), F.col("other")[i]).otherwise(term))
    total = F.aggregate(terms, F.lit(model.intercept), lambda so_far, term: so_far + term)

    spark = rows.sparkSession
    parts = math.ceil(rows.count() * (len(model.feature_names) + 1) / SCORES_PER_PART)
    with shuffles_in(spark, max(parts, spark.sparkContext.defaultParallelism)):
        ranged = range_buckets(rows.select(KEY, LABEL, order.alias("order"), contributions.alias("own")), ["order", KEY], "range")
        shuffled = next_value(ranged, "range", ["order", KEY], "own", "other")
        scores = shuffled.select(LABEL, "own", "other", which).select("at", LABEL, total.alias("z"))
        areas = {r["at"]: r["roc_auc"] for r in roc_auc(scores, ["at"], LABEL, "z").collect()}

    whole, at = areas.get(-1), {name: i for i, name in enumerate(model.feature_names)}
    found = [(name, whole, areas.get(at.get(name, -1))) for name in FEATURES]
    result = spark.createDataFrame(found, "feature string, model_auc double, shuffled_auc double")
    return result.withColumn("importance", F.col("model_auc") - F.col("shuffled_auc"))
