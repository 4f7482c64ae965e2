"""Reference SQL (DuckDB) for the profile queries, over the ``card_txns`` view."""

from cardsentry.plans.preparation_sql import VALID

_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount", "Hour"]

_CORR = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN stddev_samp({f}) > 0 AND stddev_samp(Class) > 0 "
    f"THEN covar_samp({f}, Class) / (stddev_samp({f}) * stddev_samp(Class)) END AS correlation FROM valid_hour"
    for f in _FEATURES
)

DATASET_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, 31 AS n_columns FROM card_txns"

CLASS_BALANCE_SQL = f"""
WITH {VALID}
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_count,
       CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS legitimate_count,
       CASE WHEN count(*) > 0 THEN floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000 END AS fraud_rate_pct
FROM valid_hour
"""

AMOUNT_BY_CLASS_SQL = f"""
WITH {VALID}
SELECT Class, CAST(count(*) AS BIGINT) AS n_rows, floor(avg(Amount) * 100 + 0.5) / 100 AS avg_amount
FROM valid_hour GROUP BY Class
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {VALID}
{_CORR}
"""

TOP_CORRELATED_FEATURES_SQL = f"""
WITH {VALID}, corr AS ({_CORR}),
known AS (SELECT * FROM corr WHERE correlation IS NOT NULL)
SELECT 'negative' AS side, CAST(row_number() OVER (ORDER BY correlation, feature) AS INTEGER) AS rank, feature, correlation
FROM known QUALIFY rank <= 5
UNION ALL
SELECT 'positive', CAST(row_number() OVER (ORDER BY correlation DESC, feature DESC) AS INTEGER), feature, correlation
FROM known QUALIFY row_number() OVER (ORDER BY correlation DESC, feature DESC) <= 5
"""

FRAUD_RATE_BY_HOUR_SQL = f"""
WITH {VALID}
SELECT Hour, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_count,
       floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000 AS fraud_rate_pct
FROM valid_hour GROUP BY Hour
"""

EDA_SUMMARY_SQL = f"""
WITH {VALID}, corr AS ({_CORR}),
known AS (SELECT * FROM corr WHERE correlation IS NOT NULL),
neg AS (SELECT list(feature ORDER BY correlation, feature) AS l
        FROM (SELECT * FROM known ORDER BY correlation, feature LIMIT 5)),
pos AS (SELECT list(feature ORDER BY correlation, feature) AS l
        FROM (SELECT * FROM known ORDER BY correlation DESC, feature DESC LIMIT 5)),
totals AS (
  SELECT CAST(count(*) AS BIGINT) AS total_transactions,
         CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_count,
         CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS legitimate_count,
         CASE WHEN count(*) > 0 THEN floor(100.0 * count(*) FILTER (WHERE Class = 1) / count(*) * 10000 + 0.5) / 10000 END AS fraud_rate_pct,
         floor(avg(Amount) FILTER (WHERE Class = 1) * 100 + 0.5) / 100 AS avg_fraud_amount,
         floor(avg(Amount) FILTER (WHERE Class = 0) * 100 + 0.5) / 100 AS avg_legit_amount
  FROM valid_hour
)
SELECT t.*, pos.l AS top_positive_features, neg.l AS top_negative_features FROM totals t, pos, neg
"""

QUERIES = {
    "eda_summary": EDA_SUMMARY_SQL,
    "dataset_shape": DATASET_SHAPE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "amount_by_class": AMOUNT_BY_CLASS_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "top_correlated_features": TOP_CORRELATED_FEATURES_SQL,
    "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR_SQL,
}
