"""Reference SQL (DuckDB) for the hold-out evaluation queries, over the ``holdout_scores`` view.

``R4(x)`` below is written out as ``floor(x * 10000 + 0.5) / 10000``; counts are cast to BIGINT
because DuckDB sums integers as HUGEINT.
"""

COUNTS_AT_CUTOFF = """
counts AS (
  SELECT model_name,
         CAST(count(*) FILTER (WHERE label = 1 AND fraud_probability > 0.5) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label <> 1 AND fraud_probability > 0.5) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT fraud_probability > 0.5) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label <> 1 AND NOT fraud_probability > 0.5) AS BIGINT) AS tn
  FROM holdout_scores GROUP BY model_name
)"""

RATES = """
rates AS (
  SELECT *,
         floor(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) * 10000 + 0.5) / 10000 AS precision,
         floor(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) * 10000 + 0.5) / 10000 AS recall,
         floor(coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) * 10000 + 0.5) / 10000 AS f1
  FROM counts
)"""

EXACT_AUC = """
dist AS (
  SELECT model_name, fraud_probability AS p,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM holdout_scores GROUP BY model_name, fraud_probability
),
run AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY p
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM dist
),
auc AS (
  SELECT model_name,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE)
                   / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS exact_auc
  FROM run GROUP BY model_name
)"""

DECLARED_ORDER = """
CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
                WHEN 'boosted_trees' THEN 3 ELSE 4 END"""

SWEEP = """
grid AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(10, 90) t(k)),
models AS (SELECT DISTINCT model_name FROM holdout_scores),
cells AS (
  SELECT m.model_name, g.threshold,
         CAST(count(h.label) FILTER (WHERE h.label = 1 AND h.fraud_probability >= g.threshold) AS BIGINT) AS tp,
         CAST(count(h.label) FILTER (WHERE h.label <> 1 AND h.fraud_probability >= g.threshold) AS BIGINT) AS fp,
         CAST(count(h.label) FILTER (WHERE h.label = 1 AND NOT h.fraud_probability >= g.threshold) AS BIGINT) AS fn
  FROM models m CROSS JOIN grid g JOIN holdout_scores h ON h.model_name = m.model_name
  GROUP BY m.model_name, g.threshold
),
sweep AS (
  SELECT model_name, threshold, tp, fp, fn,
         floor(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) * 10000 + 0.5) / 10000 AS precision,
         floor(coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) * 10000 + 0.5) / 10000 AS recall,
         floor(coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) * 10000 + 0.5) / 10000 AS f1
  FROM cells
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) AS rn FROM sweep
  ) WHERE rn = 1
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {COUNTS_AT_CUTOFF}
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS n FROM counts
UNION ALL SELECT model_name, 0, 1, fp FROM counts
UNION ALL SELECT model_name, 1, 0, fn FROM counts
UNION ALL SELECT model_name, 1, 1, tp FROM counts
"""

BINARY_METRICS_SQL = f"""
WITH {COUNTS_AT_CUTOFF}, {RATES}
SELECT model_name, tp, fp, fn, tn, precision, recall, f1 FROM rates
"""

ROC_AUC_SQL = f"""
WITH {EXACT_AUC}
SELECT model_name, floor(exact_auc * 10000 + 0.5) / 10000 AS roc_auc FROM auc
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {COUNTS_AT_CUTOFF},
cls AS (
  SELECT model_name, tp + fp + fn + tn AS total,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS fp_, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS fr_,
         coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS ff_, tp + fn AS fs_,
         coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0) AS lp_, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0) AS lr_,
         coalesce(CAST(2 * tn AS DOUBLE) / nullif(2 * tn + fn + fp, 0), 0) AS lf_, tn + fp AS ls_,
         coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0), 0) AS acc_
  FROM counts
),
rows_ AS (
  SELECT model_name, 'Legitimate' AS row_label, lp_ AS p, lr_ AS r, lf_ AS f, ls_ AS s FROM cls
  UNION ALL SELECT model_name, 'Fraud', fp_, fr_, ff_, fs_ FROM cls
  UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc_, total FROM cls
  UNION ALL SELECT model_name, 'macro avg', (fp_ + lp_) / 2, (fr_ + lr_) / 2, (ff_ + lf_) / 2, total FROM cls
  UNION ALL SELECT model_name, 'weighted avg',
         coalesce((fp_ * fs_ + lp_ * ls_) / nullif(total, 0), 0), coalesce((fr_ * fs_ + lr_ * ls_) / nullif(total, 0), 0),
         coalesce((ff_ * fs_ + lf_ * ls_) / nullif(total, 0), 0), total FROM cls
)
SELECT model_name, row_label,
       floor(p * 10000 + 0.5) / 10000 AS precision, floor(r * 10000 + 0.5) / 10000 AS recall,
       floor(f * 10000 + 0.5) / 10000 AS f1, CAST(s AS BIGINT) AS support
FROM rows_
"""

MODEL_COMPARISON_SQL = f"""
WITH {COUNTS_AT_CUTOFF}, {RATES}, {EXACT_AUC}
SELECT r.model_name, r.f1, r.precision, r.recall, floor(a.exact_auc * 10000 + 0.5) / 10000 AS roc_auc,
       CAST(row_number() OVER (ORDER BY r.f1 DESC, {DECLARED_ORDER.replace('model_name', 'r.model_name')}, r.model_name) AS INTEGER) AS position
FROM rates r LEFT JOIN auc a USING (model_name)
"""

SELECT_BEST_MODEL_SQL = f"""
WITH {COUNTS_AT_CUTOFF}, {RATES}
SELECT model_name, f1 FROM rates WHERE f1 > 0
ORDER BY f1 DESC, {DECLARED_ORDER}, model_name LIMIT 1
"""

RISK_BAND_COUNTS_SQL = """
WITH b AS (
  SELECT model_name,
         CAST(count(*) FILTER (WHERE fraud_probability < 0.4) AS BIGINT) AS n_low,
         CAST(count(*) FILTER (WHERE fraud_probability < 0.4 AND label = 1) AS BIGINT) AS f_low,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.4 AND fraud_probability < 0.7) AS BIGINT) AS n_mid,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.4 AND fraud_probability < 0.7 AND label = 1) AS BIGINT) AS f_mid,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.7) AS BIGINT) AS n_high,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.7 AND label = 1) AS BIGINT) AS f_high
  FROM holdout_scores GROUP BY model_name
)
SELECT model_name, 'LOW' AS risk_level, n_low AS n, f_low AS fraud_count FROM b
UNION ALL SELECT model_name, 'MEDIUM', n_mid, f_mid FROM b
UNION ALL SELECT model_name, 'HIGH', n_high, f_high FROM b
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, model_name, fraud_probability >= 0.5 AS is_fraud,
       floor(fraud_probability * 10000 + 0.5) / 10000 AS fraud_probability, CAST(0.5 AS DOUBLE) AS threshold_used
FROM holdout_scores
"""

RISK_LEVEL_SQL = """
SELECT score_id, floor(fraud_probability * 10000 + 0.5) / 10000 AS fraud_probability,
       CASE WHEN fraud_probability < 0.4 THEN 'LOW' WHEN fraud_probability < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM holdout_scores
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SWEEP}
SELECT model_name, threshold, tp, fp, fn, precision, recall, f1 FROM sweep
"""

BEST_THRESHOLD_SQL = f"""
WITH {SWEEP}
SELECT model_name, threshold, f1, precision, recall FROM best
"""

TUNED_CONFUSION_MATRIX_SQL = f"""
WITH {SWEEP},
c AS (
  SELECT b.model_name, b.threshold,
         CAST(count(*) FILTER (WHERE h.label <> 1 AND NOT h.fraud_probability >= b.threshold) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE h.label <> 1 AND h.fraud_probability >= b.threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE h.label = 1 AND NOT h.fraud_probability >= b.threshold) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE h.label = 1 AND h.fraud_probability >= b.threshold) AS BIGINT) AS tp
  FROM best b JOIN holdout_scores h USING (model_name) GROUP BY b.model_name, b.threshold
)
SELECT model_name, 0 AS actual, 0 AS predicted, threshold, tn AS n FROM c
UNION ALL SELECT model_name, 0, 1, threshold, fp FROM c
UNION ALL SELECT model_name, 1, 0, threshold, fn FROM c
UNION ALL SELECT model_name, 1, 1, threshold, tp FROM c
"""

TUNE_THRESHOLD_SQL = f"""
WITH {COUNTS_AT_CUTOFF}, {RATES},
chosen AS (SELECT model_name FROM rates WHERE f1 > 0 ORDER BY f1 DESC, {DECLARED_ORDER}, model_name LIMIT 1),
{SWEEP}
SELECT b.model_name, b.threshold AS best_threshold, b.f1, b.precision, b.recall
FROM best b JOIN chosen USING (model_name)
"""

TUNED_MODEL_METADATA_SQL = f"""
WITH {COUNTS_AT_CUTOFF}, {RATES}, {EXACT_AUC},
chosen AS (SELECT model_name FROM rates WHERE f1 > 0 ORDER BY f1 DESC, {DECLARED_ORDER}, model_name LIMIT 1),
{SWEEP}
SELECT r.model_name,
       {{'f1': r.f1, 'precision': r.precision, 'recall': r.recall,
        'roc_auc': floor(a.exact_auc * 10000 + 0.5) / 10000}} AS metrics,
       b.threshold AS best_threshold,
       {{'f1': b.f1, 'precision': b.precision, 'recall': b.recall}} AS tuned_metrics
FROM rates r JOIN chosen USING (model_name) JOIN auc a USING (model_name) JOIN best b USING (model_name)
"""

QUERIES = {
    "tuned_model_metadata": TUNED_MODEL_METADATA_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "binary_metrics": BINARY_METRICS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "model_comparison": MODEL_COMPARISON_SQL,
    "select_best_model": SELECT_BEST_MODEL_SQL,
    "risk_band_counts": RISK_BAND_COUNTS_SQL,
    "apply_threshold": APPLY_THRESHOLD_SQL,
    "risk_level": RISK_LEVEL_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "tuned_confusion_matrix": TUNED_CONFUSION_MATRIX_SQL,
    "tune_threshold": TUNE_THRESHOLD_SQL,
}
