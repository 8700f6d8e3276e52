-- include: order_fact_ctes
, j AS (
  SELECT t.order_id, coalesce(r.route_median_days, 7.0) AS route_median_days, r.route_std_days,
         coalesce(r.route_volume, 0)::BIGINT AS route_volume,
         (epoch_us(t.order_estimated_delivery_date) - epoch_us(t.order_purchase_timestamp)) / 86400000000.0 AS days_estimated
  FROM test t LEFT JOIN route_stat r ON r.seller_state = t.seller_state AND r.customer_state = t.customer_state
)
SELECT order_id, route_median_days, route_std_days, route_volume, days_estimated,
       days_estimated - route_median_days AS gap_promise_vs_reality,
       CASE WHEN days_estimated - route_median_days < -2 THEN 1 ELSE 0 END AS is_optimistic_promise
FROM j
