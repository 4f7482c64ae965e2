"""Reference SQL (DuckDB) for batch scoring with the saved linear models.

Coefficients are matched to features by name through ``unnest`` of the two parallel arrays, so
a model that lists its features in another order is scored the same way.
"""

_COLS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
_VALID = " AND ".join(f"isfinite({c})" for c in _COLS) + " AND Amount >= 0 AND Class IN (0, 1)"
_VALUE = "CASE w.f " + " ".join(f"WHEN 'V{i}' THEN t.V{i}" for i in range(1, 29)) + (
    " WHEN 'Amount' THEN (t.Amount - m.amount_center) / m.amount_scale"
    " WHEN 'Hour' THEN (CAST(t.Hour AS DOUBLE) - m.hour_center) / m.hour_scale END"
)

SCORED = f"""
txns AS (
  SELECT *, coalesce({_VALID}, false) AS valid,
         CASE WHEN isfinite(Time) THEN ((CAST(trunc(Time / 3600) AS BIGINT) % 24) + 24) % 24 END AS Hour
  FROM card_txns
),
weights AS (
  SELECT model_id, unnest(feature_names) AS f, unnest(coefficients) AS w FROM models
),
z AS (
  SELECT m.model_id, t.txn_id, m.intercept + sum(w.w * {_VALUE}) AS z
  FROM txns t JOIN models m ON true JOIN weights w ON w.model_id = m.model_id
  WHERE t.valid
  GROUP BY m.model_id, t.txn_id, m.intercept
),
p AS (
  SELECT z.model_id, z.txn_id, 1.0 / (1.0 + exp(-z.z)) AS p,
         coalesce(nullif(m.best_threshold, 'NaN'::DOUBLE), 0.5) AS t
  FROM z JOIN models m USING (model_id)
)"""

SCORE_BATCH_SQL = f"""
WITH models AS (SELECT * FROM model_artifacts WHERE status = 'active'), {SCORED}
SELECT t.txn_id, t.valid, p.p >= p.t AS is_fraud, floor(p.p * 10000 + 0.5) / 10000 AS fraud_probability,
       CASE WHEN t.valid THEN p.t END AS threshold_used,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p < 0.4 THEN 'LOW' WHEN p.p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       (SELECT model_id FROM models) AS model_id
FROM txns t LEFT JOIN p USING (txn_id)
"""

FLAGGED_TRANSACTIONS_SQL = f"""
WITH models AS (SELECT * FROM model_artifacts WHERE status = 'active'), {SCORED}
SELECT t.txn_id, t.Amount, floor(p.p * 10000 + 0.5) / 10000 AS fraud_probability,
       CASE WHEN p.p < 0.4 THEN 'LOW' WHEN p.p < 0.7 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       p.t AS threshold_used
FROM txns t JOIN p USING (txn_id)
WHERE p.p >= p.t
"""

EVALUATE_MODEL_VERSIONS_SQL = f"""
WITH models AS (SELECT * FROM model_artifacts WHERE coefficients IS NOT NULL), {SCORED},
lab AS (SELECT p.*, t.Class AS label FROM p JOIN txns t USING (txn_id)),
counts AS (
  SELECT model_id, any_value(t) AS t,
         CAST(count(*) FILTER (WHERE label = 1 AND p >= t) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label <> 1 AND p >= t) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT p >= t) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label <> 1 AND NOT p >= t) AS BIGINT) AS tn
  FROM lab GROUP BY model_id
),
dist AS (
  SELECT model_id, p, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM lab GROUP BY model_id, p
),
run AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM dist
),
auc AS (
  SELECT model_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS a
  FROM run GROUP BY model_id
)
SELECT m.model_id, m.model_name, m.version, c.t AS threshold_used, c.tp, c.fp, c.fn, c.tn,
       floor(coalesce(CAST(c.tp AS DOUBLE) / nullif(c.tp + c.fp, 0), 0) * 10000 + 0.5) / 10000 AS precision,
       floor(coalesce(CAST(c.tp AS DOUBLE) / nullif(c.tp + c.fn, 0), 0) * 10000 + 0.5) / 10000 AS recall,
       floor(coalesce(CAST(2 * c.tp AS DOUBLE) / nullif(2 * c.tp + c.fp + c.fn, 0), 0) * 10000 + 0.5) / 10000 AS f1,
       floor(a.a * 10000 + 0.5) / 10000 AS roc_auc
FROM models m JOIN counts c USING (model_id) LEFT JOIN auc a USING (model_id)
"""

QUERIES = {
    "score_batch": SCORE_BATCH_SQL,
    "flagged_transactions": FLAGGED_TRANSACTIONS_SQL,
    "evaluate_model_versions": EVALUATE_MODEL_VERSIONS_SQL,
}
