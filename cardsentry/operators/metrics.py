"""Hold-out evaluation of scored rows ``(group..., label, p)``: one pass covers every model.

All counts come from grouped aggregates with map-side combining; per-group results are tiny
tables. Rates use ``ratio`` (0 for a zero denominator) and are rounded with ``r4``.

The exact ROC AUC first collapses the rows to distinct scores per group (ties merge), then
takes running negative counts over the scores with ``running_sums``, which never sends a whole
group to one task. The approximate AUC stops at a histogram over quantile buckets of the
scores and certifies its own error bound; a group whose bound is too loose is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import is_finite, r4, ratio
from cardsentry.operators.ordering import bucket_by_edges, range_buckets, running_sums
from cardsentry.sources.schemas import DECLARED_MODELS

DEFAULT_CUTOFF = 0.5
# Threshold grid k / 100 for k = 10 .. 89 (0.10 to 0.89; 0.90 excluded).
GRID_FIRST, GRID_LAST = 10, 89
RISK_BANDS = ["LOW", "MEDIUM", "HIGH"]

# Groups and labels whose score quantiles are gathered for one shared histogram.
MANY_CLASSES = 2000


def above_cutoff(p: str = "fraud_probability", cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Evaluation rule for hard labels: flagged when ``p > cutoff`` (strictly)."""
    return F.col(p) > F.lit(cutoff)


def model_order(name: Column | str = "model_name") -> Column:
    """Sort key of model names: the declared models first, in declared order, then the rest."""
    c = F.col(name) if isinstance(name, str) else name
    pos = F.array_position(F.array(*[F.lit(m) for m in DECLARED_MODELS]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(DECLARED_MODELS) + 1))


def confusion_counts(scored: DataFrame, by: Sequence[str], flagged: Column, label: str = "label") -> DataFrame:
    """``by..., tp, fp, fn, tn`` per group."""
    is_pos = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count_if(flagged & is_pos).cast("bigint").alias("tp"),
        F.count_if(flagged & ~is_pos).cast("bigint").alias("fp"),
        F.count_if(~flagged & is_pos).cast("bigint").alias("fn"),
        F.count_if(~flagged & ~is_pos).cast("bigint").alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add positive-class ``precision``, ``recall`` and ``f1``, rounded with r4."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": r4(ratio(tp, tp + fp)),
            "recall": r4(ratio(tp, tp + fn)),
            "f1": r4(ratio(2 * tp, 2 * tp + fp + fn)),
        }
    )


def binary_metrics(scored: DataFrame, by: Sequence[str], flagged: Column | None = None, label: str = "label") -> DataFrame:
    """``by..., tp, fp, fn, tn, precision, recall, f1`` at the default cut-off ``p > 0.5``."""
    flagged = above_cutoff() if flagged is None else flagged
    return with_rates(confusion_counts(scored, by, flagged, label))


def confusion_matrix(scored: DataFrame, by: Sequence[str], flagged: Column | None = None, label: str = "label", extra: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, ``actual`` x ``predicted``, empty cells included with ``n = 0``."""
    flagged = above_cutoff() if flagged is None else flagged
    counts = confusion_counts(scored, list(by) + list(extra), flagged, label)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return counts.select(*by, *extra, F.inline(cells))


def _distinct_scores(scored: DataFrame, by: Sequence[str], label: str, p: str) -> DataFrame:
    is_pos = F.col(label) == 1
    return scored.groupBy(*by, p).agg(
        F.count_if(is_pos).cast("bigint").alias("__pos"), F.count_if(~is_pos).cast("bigint").alias("__neg")
    )


def _auc_from_parts(parts: DataFrame, by: Sequence[str], twice_wins: Column) -> DataFrame:
    """AUC = sum(2 * wins) / (2 P N); NULL when a group lacks either class."""
    agg = parts.groupBy(*by).agg(
        F.sum(twice_wins).alias("__w2"),
        F.sum("__pos").alias("__P"),
        F.sum("__neg").alias("__N"),
    )
    denom = F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__w2").cast("double") / denom)
    return agg.select(*by, auc.alias("roc_auc"))


def roc_auc_exact(scored: DataFrame, by: Sequence[str], label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """Unrounded ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Over distinct scores in ascending order, ``AUC = sum(pos * (neg_below + neg / 2)) / (P N)``.
    Counts are multiplied as decimals, so the sum is exact at any table size.
    """
    bucketed = range_buckets(_distinct_scores(scored, by, label, p), [*by, p], "__b")
    run = running_sums(bucketed, by, "__b", [p], {"__below": F.col("__neg")}, inclusive=False)
    dec = "decimal(20,0)"
    twice = F.col("__pos").cast(dec) * (F.lit(2).cast(dec) * F.col("__below").cast(dec) + F.col("__neg").cast(dec))
    return _auc_from_parts(run, by, twice)


def roc_auc(scored: DataFrame, by: Sequence[str], label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """Exact ROC AUC per group, rounded with r4; NULL when a group lacks either class."""
    return roc_auc_exact(scored, by, label, p).withColumn("roc_auc", r4("roc_auc"))


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "label",
    p: str = "fraud_probability",
    buckets_per_class: int = 1000,
    max_relative_error: float = 0.005,
) -> DataFrame:
    """ROC AUC per group within ``max_relative_error``, from one histogram pass.

    Bucket edges are quantiles of the positive and of the negative scores of every group, and
    each edge value is a bucket of its own, so heavily repeated scores are counted exactly.
    Pairs inside one multi-valued bucket count one half, which misses the true value by at most
    half their share; that bound is computed per group, and a group whose bound exceeds the
    allowed error is recomputed exactly.
    """
    by = list(by)
    probs = [i / buckets_per_class for i in range(1, buckets_per_class)]
    per_class = scored.groupBy(*by, label).agg(
        F.percentile_approx(F.col(p).cast("double"), probs, 10 * buckets_per_class).alias("__q")
    )
    if per_class.count() > MANY_CLASSES:  # their edges together would outweigh the histogram's gain
        return roc_auc_exact(scored, by, label, p)
    rows = per_class.collect()
    edges = {float(v) for r in rows for v in (r["__q"] or []) if v is not None and math.isfinite(v)}
    bucketed = bucket_by_edges(scored, p, sorted(edges), "__b", singleton_edges=True)
    is_pos = F.col(label) == 1
    hist = bucketed.groupBy(*by, "__b").agg(
        F.count_if(is_pos).cast("bigint").alias("__pos"),
        F.count_if(~is_pos).cast("bigint").alias("__neg"),
        (F.min(p) < F.max(p)).alias("__mixed"),
    )
    below = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__below", F.coalesce(F.sum("__neg").over(below), F.lit(0)))
    dec = "decimal(20,0)"
    twice = F.col("__pos").cast(dec) * (F.lit(2).cast(dec) * F.col("__below").cast(dec) + F.col("__neg").cast(dec))
    loose = F.when(F.col("__mixed"), F.col("__pos").cast(dec) * F.col("__neg").cast(dec)).otherwise(F.lit(0).cast(dec))
    est = hist.groupBy(*by).agg(
        F.sum(twice).alias("__w2"), F.sum(loose).alias("__loose"), F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N")
    )
    denom = F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    est = est.withColumns(
        {
            "roc_auc": F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__w2").cast("double") / denom),
            "__bound": F.col("__loose").cast("double") / denom,
        }
    )
    est = est.withColumn("__ok", F.coalesce(F.col("__bound") <= F.lit(max_relative_error) * F.col("roc_auc"), F.lit(True)))
    # Certified groups keep the histogram value; any others fall back to the exact computation.
    checked = est.select(*by, "roc_auc", "__ok").collect()
    loose_keys = [r for r in checked if not r["__ok"]]
    good = est.filter(F.col("__ok")).select(*by, "roc_auc")
    if not loose_keys:
        return good
    cond = F.lit(False)
    for key in loose_keys:
        one = F.lit(True)
        for c in by:
            one = one & F.col(c).eqNullSafe(F.lit(key[c]))
        cond = cond | one
    return good.unionByName(roc_auc_exact(scored.filter(cond), by, label, p))


def classification_report(scored: DataFrame, by: Sequence[str], flagged: Column | None = None, label: str = "label") -> DataFrame:
    """Five rows per group: 'Legitimate', 'Fraud', 'accuracy', 'macro avg', 'weighted avg'."""
    flagged = above_cutoff() if flagged is None else flagged
    c = confusion_counts(scored, by, flagged, label)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    fraud = (ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn), tp + fn)
    legit = (ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp), tn + fp)

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("row_label"),
            r4(prec).alias("precision"),
            r4(rec).alias("recall"),
            r4(f1).alias("f1"),
            support.cast("bigint").alias("support"),
        )

    def weighted(i):
        return ratio(fraud[i] * fraud[3] + legit[i] * legit[3], total)

    rows = F.array(
        row("Legitimate", *legit),
        row("Fraud", *fraud),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(tp + tn, total), total),
        row("macro avg", (fraud[0] + legit[0]) / 2, (fraud[1] + legit[1]) / 2, (fraud[2] + legit[2]) / 2, total),
        row("weighted avg", weighted(0), weighted(1), weighted(2), total),
    )
    return c.select(*by, F.inline(rows))


def model_comparison(scored: DataFrame, model: str = "model_name", label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """One row per model: f1, precision, recall (p > 0.5), roc_auc, all r4, and ``position`` by f1."""
    metrics = binary_metrics(scored, [model], above_cutoff(p), label)
    auc = roc_auc(scored, [model], label, p)
    joined = metrics.join(auc, model, "left")
    rank = Window.orderBy(F.desc("f1"), model_order(model), model)
    return joined.select(
        model, "f1", "precision", "recall", "roc_auc", F.row_number().over(rank).cast("int").alias("position")
    )


def pick_best(comparison: DataFrame, model: str = "model_name") -> DataFrame:
    """The model with the highest rounded f1, the first declared winning ties.

    Raises when every f1 is 0: then no model is better than flagging nothing.
    """
    rows = comparison.select(model, "f1", model_order(model).alias("__o")).collect()
    if not rows or all((r["f1"] or 0.0) == 0.0 for r in rows):
        raise ValueError("no best model: every candidate has f1 = 0 at the default cut-off")
    best = sorted(rows, key=lambda r: (-r["f1"], r["__o"], r[model]))[0]
    return comparison.sparkSession.createDataFrame([(best[model], float(best["f1"]))], f"{model} string, f1 double")


def _grid_bucket(p: Column) -> Column:
    """Largest grid index k with ``p >= k / 100``, clipped to 9..90.

    ``floor(p * 100)`` alone misplaces some values (0.29 * 100 is 28.999...), so the index is
    corrected against the exact thresholds ``k / 100`` as doubles.
    """
    k = F.floor(p * F.lit(100.0))
    up = F.when(p >= (k + 1).cast("double") / F.lit(100.0), 1).otherwise(0)
    down = F.when(p < k.cast("double") / F.lit(100.0), 1).otherwise(0)
    b = k + up - down
    return F.least(F.greatest(b, F.lit(GRID_FIRST - 1)), F.lit(GRID_LAST + 1)).cast("int")


def score_histogram(scored: DataFrame, by: Sequence[str], label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """``by..., bucket, pos, neg``: frauds and legitimate rows between two neighbouring thresholds, at most 82 rows a group."""
    is_pos = F.col(label) == 1
    return scored.groupBy(*by, _grid_bucket(F.col(p)).alias("bucket")).agg(
        F.count_if(is_pos).cast("bigint").alias("pos"), F.count_if(~is_pos).cast("bigint").alias("neg")
    )


def swept(histogram: DataFrame, by: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """80 rows per group: ``threshold`` and, for each of ``sums``, what lies ``{name}_from`` and ``{name}_below`` it."""
    kinds = dict(histogram.dtypes)
    bins = F.array_sort(F.collect_list(F.struct("bucket", *sums))).alias("bins")
    at = histogram.groupBy(*by).agg(bins).withColumn("k", F.explode(F.sequence(F.lit(GRID_FIRST), F.lit(GRID_LAST))))

    def total(name: str, counts) -> Column:
        return F.aggregate(F.filter("bins", counts), F.lit(0).cast(kinds[name]), lambda so_far, b: so_far + b[name])

    return at.select(
        *by,
        (F.col("k").cast("double") / F.lit(100.0)).alias("threshold"),
        *[total(name, lambda b: b["bucket"] >= F.col("k")).alias(f"{name}_from") for name in sums],
        *[total(name, lambda b: b["bucket"] < F.col("k")).alias(f"{name}_below") for name in sums],
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str], label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """80 rows per group: ``threshold, tp, fp, fn, precision, recall, f1`` with ``p >= t``, from one pass over the scores."""
    sweep = swept(score_histogram(scored, by, label, p), by, ["pos", "neg"])
    counts = sweep.select(*by, "threshold", F.col("pos_from").alias("tp"), F.col("neg_from").alias("fp"), F.col("pos_below").alias("fn"))
    return with_rates(counts).select(*by, "threshold", "tp", "fp", "fn", "precision", "recall", "f1")


def cross_fitted_threshold(scored: DataFrame, fold: Column, model: str = "model_name", label: str = "label", p: str = "fraud_probability") -> DataFrame:
    """Each model's counts and rates when every fold is judged at the best threshold of the others.

    One histogram serves all: what the other folds hold is the whole less the fold itself.
    ``tuned_f1`` is what the best threshold of all rows promises.
    """
    own = swept(score_histogram(scored.withColumn("fold", fold), [model, "fold"], label, p), [model, "fold"], ["pos", "neg"])
    whole = Window.partitionBy(model, "threshold")
    counts = {"tp": "pos_from", "fp": "neg_from", "fn": "pos_below"}
    everything = with_rates(own.select("*", *[F.sum(c).over(whole).alias(name) for name, c in counts.items()]))
    everything = everything.withColumn("whole_f1", F.col("f1")).drop("precision", "recall", "f1")
    others = with_rates(everything.withColumns({name: F.col(name) - F.col(c) for name, c in counts.items()}))
    best = Window.partitionBy(model, "fold").orderBy(F.desc("f1"), "threshold")
    tuned = F.max("whole_f1").over(Window.partitionBy(model)).alias("tuned_f1")
    chosen = others.select(model, "threshold", *counts.values(), F.row_number().over(best).alias("place"), tuned).where("place = 1")
    summed = chosen.groupBy(model).agg(
        *[F.sum(c).cast("bigint").alias(name) for name, c in counts.items()],
        F.min("threshold").alias("min_threshold"), F.max("threshold").alias("max_threshold"), F.first("tuned_f1").alias("tuned_f1"),
    )
    return with_rates(summed).select(model, *counts, "precision", "recall", "f1", "min_threshold", "max_threshold", "tuned_f1")


def threshold_costs(scored: DataFrame, amounts: DataFrame, review_fee: float, model: str = "model_name", key: str = "txn_id") -> DataFrame:
    """Expected loss of each model at 80 thresholds: missed frauds cost their ``Amount``, flagged rows a review.

    ``amounts`` has one row for each ``key``. Only frauds are joined with it; one without a
    usable amount costs nothing and is counted in ``n_unpriced``.
    """
    frauds = scored.where("label = 1").join(amounts.select(key, "Amount"), key, "left")
    usable = is_finite("Amount") & (F.col("Amount") >= 0)
    prices = frauds.groupBy(model, _grid_bucket(F.col("fraud_probability")).alias("bucket")).agg(
        F.sum(F.when(usable, F.col("Amount")).otherwise(0.0)).alias("amount"), F.count_if(~usable).alias("unpriced")
    )
    rows = score_histogram(scored, [model]).select(model, "bucket", "pos", (F.col("pos") + F.col("neg")).alias("rows"))
    both = rows.unionByName(prices, allowMissingColumns=True).fillna(0)
    sweep = swept(both, [model], ["pos", "rows", "amount", "unpriced"])
    loss = F.col("amount_below") + F.lit(float(review_fee)) * F.col("rows_from")
    return sweep.select(
        model, "threshold", F.col("rows_from").alias("n_flagged"), F.col("pos_below").alias("n_missed"),
        F.col("unpriced_below").alias("n_unpriced"), F.col("amount_below").alias("missed_amount"),
        loss.alias("total_loss"), (loss / (F.col("rows_from") + F.col("rows_below"))).alias("expected_loss"),
    )


def best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the sweep row with the highest rounded f1; the lowest threshold wins ties."""
    w = Window.partitionBy(*by).orderBy(F.desc("f1"), F.asc("threshold"))
    return (
        sweep.withColumn("__r", F.row_number().over(w))
        .filter(F.col("__r") == 1)
        .select(*by, "threshold", "f1", "precision", "recall")
    )


def risk_band_counts(banded: DataFrame, by: Sequence[str], label: str = "label", band: str = "risk_level") -> DataFrame:
    """Rows and frauds per group and risk band; all three bands appear, empty ones with 0."""
    is_pos = F.col(label) == 1
    aggs = []
    for b in RISK_BANDS:
        in_band = F.col(band) == F.lit(b)
        aggs += [F.count_if(in_band).alias(f"__n_{b}"), F.count_if(in_band & is_pos).alias(f"__f_{b}")]
    per = banded.groupBy(*by).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(b).alias(band), F.col(f"__n_{b}").cast("bigint").alias("n"), F.col(f"__f_{b}").cast("bigint").alias("fraud_count"))
            for b in RISK_BANDS
        ]
    )
    return per.select(*by, F.inline(cells))
