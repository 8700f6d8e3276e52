-- include: order_fact_ctes
SELECT * FROM fact WHERE review_score IS NOT NULL
