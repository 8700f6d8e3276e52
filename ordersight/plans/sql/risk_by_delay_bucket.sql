-- include: order_fact_ctes
, d AS (
  SELECT target, (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay FROM pop
),
b AS (
  SELECT target, CASE WHEN delay > -100 AND delay <= -5 THEN '(-100, -5]' WHEN delay > -5 AND delay <= 0 THEN '(-5, 0]'
    WHEN delay > 0 AND delay <= 3 THEN '(0, 3]' WHEN delay > 3 AND delay <= 7 THEN '(3, 7]'
    WHEN delay > 7 AND delay <= 100 THEN '(7, 100]' END AS bucket FROM d
)
SELECT bucket AS delay_bucket, count(*)::BIGINT AS rows, avg(target) AS bad_rate FROM b WHERE bucket IS NOT NULL GROUP BY bucket
UNION ALL
SELECT 'all', count(*)::BIGINT, avg(target) FROM b
