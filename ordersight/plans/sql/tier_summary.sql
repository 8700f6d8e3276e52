-- include: order_fact_ctes
, cuts AS (SELECT quantile_cont(risk_score, 0.95) AS hi, quantile_cont(risk_score, 0.5) AS lo FROM record_scores),
tiered AS (
  SELECT target, CASE WHEN risk_score >= hi THEN 'RED (Critical)' WHEN risk_score >= lo THEN 'YELLOW (Warning)' ELSE 'GREEN (Safe)' END AS tier
  FROM record_scores, cuts
),
per AS (SELECT tier, count(*)::BIGINT AS n, sum(target)::BIGINT AS bad FROM tiered GROUP BY tier)
SELECT tier AS Tier, n AS Total_Orders, bad AS Bad_Reviews_Found, bad / n AS Precision,
       coalesce(bad / nullif(sum(bad) OVER (), 0), 0.0) AS Capture_Rate
FROM per
