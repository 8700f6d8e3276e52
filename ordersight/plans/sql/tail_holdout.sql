-- include: order_fact_ctes
, r AS (SELECT order_id, order_purchase_timestamp, row_number() OVER (ORDER BY order_purchase_timestamp, order_id, review_score) - 1 AS pos FROM train),
n AS (SELECT count(*) AS n FROM train)
SELECT order_id, order_purchase_timestamp, CASE WHEN pos < n - floor(0.15 * n) THEN 'fit' ELSE 'validation' END AS role FROM r, n
