-- include: order_fact_ctes
, cuts AS (SELECT quantile_cont(risk_score, 0.95) AS hi, quantile_cont(risk_score, 0.5) AS lo FROM record_scores),
tiered AS (
  SELECT target, CASE WHEN risk_score >= hi THEN 'RED (Critical)' WHEN risk_score >= lo THEN 'YELLOW (Warning)' ELSE 'GREEN (Safe)' END AS tier
  FROM record_scores, cuts
),
per AS (SELECT tier, count(*) AS n, sum(target) AS bad FROM tiered GROUP BY tier)
SELECT tier AS Tier, bad / n AS Precision,
       CASE WHEN sum(bad) OVER () > 0 THEN (bad / n) / (sum(bad) OVER () / sum(n) OVER ()) END AS Lift
FROM per
