"""Reference SQL (DuckDB) for the preparation queries, over the ``card_txns`` view.

The split and scaler statements spell out the same rules as the Spark jobs: valid rows, the
hour of day, per-class quotas by largest remainder, the md5 order within a class and
interpolated quartiles of the train rows.
"""

_COLS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
_V = ", ".join(f"V{i}" for i in range(1, 29))

VALID = f"""
valid AS (
  SELECT * FROM card_txns
  WHERE {' AND '.join(f'isfinite({c})' for c in _COLS)} AND Amount >= 0 AND Class IN (0, 1)
),
valid_hour AS (
  SELECT * EXCLUDE (Time), CAST(((CAST(trunc(Time / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS Hour
  FROM valid
)"""

SPLIT = f"""
{VALID},
cls AS (SELECT Class, count(*) AS n_c FROM valid_hour GROUP BY Class),
tot AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(sum(n_c) / 5.0) AS BIGINT) AS n_train FROM cls),
base AS (
  SELECT c.Class, c.n_c, (t.n_train * c.n_c) // t.n AS q, (t.n_train * c.n_c) % t.n AS rem,
         t.n_train - sum((t.n_train * c.n_c) // t.n) OVER () AS leftover
  FROM cls c, tot t
),
quota AS (
  SELECT Class, n_c - (q + CASE WHEN row_number() OVER (ORDER BY rem DESC, Class) <= leftover THEN 1 ELSE 0 END) AS n_test
  FROM base
),
ordered AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.Class ORDER BY md5('42:split:' || CAST(v.txn_id AS VARCHAR)), v.txn_id) AS pos
  FROM valid_hour v
),
split AS (
  SELECT o.* EXCLUDE (pos), CASE WHEN o.pos <= q.n_test THEN 'test' ELSE 'train' END AS split
  FROM ordered o JOIN quota q USING (Class)
),
scaler AS (
  SELECT quantile_cont(Amount, 0.25) AS a25, quantile_cont(Amount, 0.5) AS a50, quantile_cont(Amount, 0.75) AS a75,
         quantile_cont(Hour, 0.25) AS h25, quantile_cont(Hour, 0.5) AS h50, quantile_cont(Hour, 0.75) AS h75
  FROM split WHERE split = 'train'
)"""

READ_TRANSACTIONS_SQL = f"SELECT txn_id, Time, {_V}, Amount, Class FROM card_txns"

HOUR_OF_DAY_SQL = f"""
SELECT txn_id, {_V}, Amount, Class,
       CASE WHEN isfinite(Time) THEN CAST(((CAST(trunc(Time / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) END AS Hour
FROM card_txns
"""

SELECT_FEATURES_SQL = f"""
WITH {VALID}
SELECT txn_id, [{_V}, Amount, CAST(Hour AS DOUBLE)] AS features, Class AS label FROM valid_hour
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {SPLIT}
SELECT txn_id, Class, split FROM split
"""

ROBUST_SCALER_FIT_SQL = f"""
WITH {SPLIT}
SELECT 'Amount' AS feature, a25 AS q25, a50 AS center, a75 AS q75, CASE WHEN a75 - a25 = 0 THEN 1.0 ELSE a75 - a25 END AS scale FROM scaler
UNION ALL
SELECT 'Hour', h25, h50, h75, CASE WHEN h75 - h25 = 0 THEN 1.0 ELSE h75 - h25 END FROM scaler
"""

ROBUST_SCALER_TRANSFORM_SQL = f"""
WITH {SPLIT}
SELECT s.txn_id, s.split, {', '.join(f's.V{i}' for i in range(1, 29))},
       (s.Amount - c.a50) / CASE WHEN c.a75 - c.a25 = 0 THEN 1.0 ELSE c.a75 - c.a25 END AS Amount,
       (CAST(s.Hour AS DOUBLE) - c.h50) / CASE WHEN c.h75 - c.h25 = 0 THEN 1.0 ELSE c.h75 - c.h25 END AS Hour,
       s.Class
FROM split s, scaler c
"""

SPLIT_CLASS_BALANCE_SQL = f"""
WITH {SPLIT}
SELECT split, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_count,
       CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS legitimate_count,
       floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000 AS fraud_rate_pct
FROM split GROUP BY split
"""

_F = [f"V{i}" for i in range(1, 29)] + ["Amount", "Hour"]
_D2 = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in _F)
_LERP = ", ".join(f"p.x_{f} + d.u * (p.y_{f} - p.x_{f}) AS {f}" for f in _F)
_XY = ", ".join(f"x.{f} AS x_{f}, y.{f} AS y_{f}" for f in _F)
_FEATS = ", ".join(_F)

SMOTE = f"""
{SPLIT},
scaled AS (
  SELECT s.txn_id, s.split, {', '.join(f's.V{i}' for i in range(1, 29))},
         (s.Amount - c.a50) / CASE WHEN c.a75 - c.a25 = 0 THEN 1.0 ELSE c.a75 - c.a25 END AS Amount,
         (CAST(s.Hour AS DOUBLE) - c.h50) / CASE WHEN c.h75 - c.h25 = 0 THEN 1.0 ELSE c.h75 - c.h25 END AS Hour,
         s.Class
  FROM split s, scaler c
),
train AS (SELECT * FROM scaled WHERE split = 'train'),
minority AS (SELECT * FROM train WHERE Class = 1),
nn AS (
  SELECT txn_id, CAST(row_number() OVER (PARTITION BY txn_id ORDER BY d2, neighbor_id) AS INTEGER) AS rank, neighbor_id, sqrt(d2) AS distance
  FROM (SELECT a.txn_id, b.txn_id AS neighbor_id, {_D2} AS d2 FROM minority a JOIN minority b ON a.txn_id <> b.txn_id)
  QUALIFY rank <= 5
),
counts AS (SELECT count(*) FILTER (WHERE Class = 0) AS n_major, count(*) FILTER (WHERE Class = 1) AS n_minor FROM train),
numbered AS (
  SELECT nn.txn_id, nn.neighbor_id, (dense_rank() OVER (ORDER BY nn.txn_id) - 1) * 5 + nn.rank - 1 AS q FROM nn
),
pairs AS (
  SELECT n.q, {_XY} FROM numbered n JOIN minority x ON x.txn_id = n.txn_id JOIN minority y ON y.txn_id = n.neighbor_id
),
draws AS (
  SELECT i,
         ('0x' || substr(md5('42:pair:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT % (5 * n_minor) AS q,
         CAST(('0x' || substr(md5('42:gap:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 AS u
  FROM (SELECT unnest(range(greatest(n_major - n_minor, 0))) AS i, n_minor FROM counts)
),
synthetic AS (
  SELECT -(d.i + 1) AS txn_id, {_LERP}, 1 AS Class FROM draws d JOIN pairs p USING (q)
),
resampled AS (
  SELECT txn_id, {_FEATS}, Class, false AS synthetic FROM train
  UNION ALL SELECT txn_id, {_FEATS}, Class, true FROM synthetic
),
prepared AS (
  SELECT 'train' AS split, txn_id, {_FEATS}, Class, synthetic FROM resampled
  UNION ALL SELECT 'test', txn_id, {_FEATS}, Class, false FROM scaled WHERE split = 'test'
)"""

SMOTE_NEIGHBORS_SQL = f"WITH {SMOTE} SELECT txn_id, rank, neighbor_id, distance FROM nn"
SMOTE_SYNTHESIZE_SQL = f"WITH {SMOTE} SELECT txn_id, {_FEATS}, Class FROM synthetic"
SMOTE_RESAMPLE_SQL = f"WITH {SMOTE} SELECT txn_id, {_FEATS}, Class, synthetic FROM resampled"
PREPARE_TRAINING_DATA_SQL = f"WITH {SMOTE} SELECT * FROM prepared"
WRITE_SPLITS_SQL = PREPARE_TRAINING_DATA_SQL
READ_SPLITS_SQL = f"WITH {SMOTE} SELECT split, txn_id, [{_FEATS}] AS features, Class AS label, synthetic FROM prepared"
SMOTE_CLASS_BALANCE_SQL = f"""
WITH {SMOTE}
SELECT 'before' AS stage, CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS legitimate_count,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_count,
       floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000 AS fraud_rate_pct
FROM train
UNION ALL
SELECT 'after', CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT), CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT),
       floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000
FROM resampled
"""

QUERIES = {
    "smote_neighbors": SMOTE_NEIGHBORS_SQL,
    "smote_synthesize": SMOTE_SYNTHESIZE_SQL,
    "smote_resample": SMOTE_RESAMPLE_SQL,
    "prepare_training_data": PREPARE_TRAINING_DATA_SQL,
    "write_splits": WRITE_SPLITS_SQL,
    "read_splits": READ_SPLITS_SQL,
    "smote_class_balance": SMOTE_CLASS_BALANCE_SQL,
    "read_transactions": READ_TRANSACTIONS_SQL,
    "hour_of_day": HOUR_OF_DAY_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "robust_scaler_fit": ROBUST_SCALER_FIT_SQL,
    "robust_scaler_transform": ROBUST_SCALER_TRANSFORM_SQL,
    "split_class_balance": SPLIT_CLASS_BALANCE_SQL,
}
