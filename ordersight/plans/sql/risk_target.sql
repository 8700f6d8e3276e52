-- include: order_fact_ctes
SELECT order_id, review_score, CASE WHEN review_score <= 3 THEN 1 ELSE 0 END AS target FROM fact
