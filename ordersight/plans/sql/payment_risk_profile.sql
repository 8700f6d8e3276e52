WITH paid AS (
  SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type, sum(payment_value) AS paid
  FROM order_payments GROUP BY 1
),
pop AS (
  SELECT p.payment_type, p.paid, CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END AS bad
  FROM shop_orders o JOIN order_reviews r USING (order_id) LEFT JOIN paid p USING (order_id)
  WHERE o.order_status = 'delivered' AND r.review_score IS NOT NULL
)
SELECT payment_type, count(*) AS review_rows, sum(bad)::BIGINT AS bad_reviews, avg(bad) AS bad_rate,
       avg(bad) / nullif((SELECT avg(bad) FROM pop), 0) AS lift, avg(paid) AS mean_paid
FROM pop GROUP BY 1
