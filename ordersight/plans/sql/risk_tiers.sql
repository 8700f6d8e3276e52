-- include: order_fact_ctes
, cuts AS (SELECT quantile_cont(risk_score, 0.95) AS hi, quantile_cont(risk_score, 0.7) AS lo FROM record_scores)
SELECT order_id, risk_score,
       CASE WHEN risk_score >= hi THEN 'RED (Critical)' WHEN risk_score >= lo THEN 'YELLOW (Warning)' ELSE 'GREEN (Safe)' END AS tier,
       hi AS high, lo AS low
FROM record_scores, cuts
