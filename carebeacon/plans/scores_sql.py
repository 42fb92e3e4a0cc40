"""Reference SQL (DuckDB dialect) for the stored-score jobs, used as test oracles.

The metrics read a view scored_outcomes of (patient_id, score, label)."""

RISK_CATEGORY_CUT_SQL = """
SELECT patient_id, risk_score,
  CASE WHEN isnan(risk_score) THEN NULL
       WHEN risk_score > 0 AND risk_score <= 0.3 THEN 'LOW_RISK'
       WHEN risk_score > 0.3 AND risk_score <= 0.7 THEN 'MED_RISK'
       WHEN risk_score > 0.7 AND risk_score <= 1 THEN 'HIGH_RISK' END AS band
FROM patient_risk_scores
"""

RISK_CATEGORY_SQL_SQL = """
SELECT patient_id, risk_score,
  CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 'HIGH_RISK'
       WHEN risk_score < 0.3 THEN 'LOW_RISK'
       WHEN risk_score < 0.7 THEN 'MED_RISK'
       ELSE 'HIGH_RISK' END AS band
FROM patient_risk_scores
"""

RISK_CATEGORY_SCORER_SQL = """
SELECT patient_id, risk_score,
  CASE WHEN isnan(risk_score) THEN NULL
       WHEN risk_score >= 0 AND risk_score <= 0.3 THEN 'LOW_RISK'
       WHEN risk_score > 0.3 AND risk_score <= 0.7 THEN 'MED_RISK'
       WHEN risk_score > 0.7 AND risk_score <= 1 THEN 'HIGH_RISK' END AS band
FROM patient_risk_scores
"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT * FROM scored_outcomes),
g AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g)
SELECT CASE WHEN SUM(pos) = 0 OR SUM(neg) = 0 THEN NULL
            ELSE CAST(SUM(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (SUM(pos) * SUM(neg)) END AS auc,
       CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS n_pos, CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS n_neg
FROM c
"""

PRECISION_RECALL_SQL = f"""
WITH s AS (SELECT * FROM scored_outcomes),
c AS (SELECT COUNT(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             COUNT(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             COUNT(*) FILTER (WHERE NOT score > 0.5 AND label = 1) AS fn,
             COUNT(*) FILTER (WHERE NOT score > 0.5 AND label = 0) AS tn FROM s)
SELECT 0.5::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""

SCORE_CALIBRATION_SQL = f"""
WITH s AS (SELECT * FROM scored_outcomes)
SELECT CAST(CASE WHEN score < 1 THEN floor(score * 10) ELSE 9 END AS INTEGER) AS bin,
       COUNT(*)::BIGINT AS rows, AVG(score) AS mean_score, AVG(label::DOUBLE) AS positive_rate
FROM s WHERE score >= 0 AND score <= 1
GROUP BY 1
"""
