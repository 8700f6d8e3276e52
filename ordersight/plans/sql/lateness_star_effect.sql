-- include: order_fact_ctes
, d AS (
  SELECT review_score, least(greatest(ceil((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0), 0), 30)::INTEGER AS late_days
  FROM pop WHERE order_delivered_customer_date IS NOT NULL
),
g AS (SELECT late_days, count(*)::BIGINT AS rows, avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_share FROM d GROUP BY late_days),
base AS (SELECT max(one_star_share) AS b FROM g WHERE late_days = 0)
SELECT late_days, rows, one_star_share, CASE WHEN b > 0 THEN one_star_share / b END AS ratio FROM g LEFT JOIN base ON true
