-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train'),
imp AS (SELECT coalesce(customer_state, coalesce((SELECT customer_state FROM tr WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1), 'Missing')) AS customer_state, coalesce(seller_state, coalesce((SELECT seller_state FROM tr WHERE seller_state IS NOT NULL GROUP BY seller_state ORDER BY count(*) DESC, seller_state LIMIT 1), 'Missing')) AS seller_state, coalesce(product_category_name_english, coalesce((SELECT product_category_name_english FROM tr WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english ORDER BY count(*) DESC, product_category_name_english LIMIT 1), 'Missing')) AS product_category_name_english, coalesce(product_category_name, coalesce((SELECT product_category_name FROM tr WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1), 'Missing')) AS product_category_name FROM tr),
cnt AS (
SELECT 'customer_state' AS column_name, customer_state AS label, count(*) AS n FROM imp GROUP BY customer_state
UNION ALL
SELECT 'seller_state' AS column_name, seller_state AS label, count(*) AS n FROM imp GROUP BY seller_state
UNION ALL
SELECT 'product_category_name_english' AS column_name, product_category_name_english AS label, count(*) AS n FROM imp GROUP BY product_category_name_english
UNION ALL
SELECT 'product_category_name' AS column_name, product_category_name AS label, count(*) AS n FROM imp GROUP BY product_category_name
),
top AS (SELECT column_name, label FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) AS r FROM cnt) WHERE r <= 25
  UNION SELECT DISTINCT column_name, 'Other' FROM cnt)
SELECT column_name, label, (row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "binary") - 1)::INTEGER AS code FROM top
