-- include: order_fact_ctes
, c AS (
  SELECT 'customer_state' AS column_name, customer_state AS value, count(*) AS n FROM fact WHERE customer_state IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'product_category_name_english', product_category_name_english, count(*) FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'review_score', review_score::VARCHAR, count(*) FROM fact WHERE review_score IS NOT NULL GROUP BY 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c)
SELECT column_name, rank::INTEGER AS rank, value, n::BIGINT AS count FROM r
WHERE (column_name = 'customer_state' AND rank <= 10) OR (column_name = 'product_category_name_english' AND rank <= 15) OR column_name = 'review_score'
