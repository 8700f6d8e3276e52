-- include: order_fact_ctes
, delivered AS (
  SELECT seller_state, customer_state, split,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS promised
  FROM split
  WHERE order_delivered_customer_date IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
),
learned AS (
  SELECT seller_state, customer_state, count(*) AS route_volume,
         quantile_cont(promised, 0.5) AS promised_days, quantile_cont(days, 0.95) AS needed_days
  FROM delivered WHERE split = 'train' GROUP BY ALL
)
SELECT l.seller_state, l.customer_state, l.route_volume, l.promised_days, l.needed_days,
       count(d.days) AS test_rows,
       avg((d.days > d.promised)::INT) AS late_share,
       avg((d.days > l.needed_days)::INT) AS late_share_needed
FROM learned l
LEFT JOIN delivered d ON d.split = 'test' AND d.seller_state = l.seller_state AND d.customer_state = l.customer_state
GROUP BY ALL
