-- include: order_fact_ctes
SELECT count(*)::BIGINT AS rows, avg(pow(risk_score - target, 2)) AS brier FROM record_scores
