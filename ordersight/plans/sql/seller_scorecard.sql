-- include: order_fact_ctes
, m AS (SELECT avg(target) AS m FROM pop)
SELECT seller_id, count(*)::BIGINT AS orders, avg(target) AS bad_rate,
       avg(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0 ELSE 0.0 END END) AS late_share,
       quantile_cont((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0, 0.5) AS median_delivery_days,
       (sum(target) + 10 * any_value(m)) / (count(*) + 10) AS smoothed_score
FROM pop, m WHERE seller_id IS NOT NULL GROUP BY seller_id
