WITH known AS (
  SELECT o.*, c.customer_unique_id,
         EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id AND r.review_score <= 3) AS bad
  FROM shop_orders o LEFT JOIN shop_customers c USING (customer_id)
)
SELECT o.order_id, o.customer_unique_id,
       (epoch_us((SELECT max(order_purchase_timestamp) FROM shop_orders)) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS delay_days,
       count(e.order_id) AS previous_orders,
       count(*) FILTER (WHERE e.order_delivered_customer_date > e.order_estimated_delivery_date) AS previous_late,
       count(*) FILTER (WHERE e.bad) AS previous_bad,
       max(e.order_purchase_timestamp) AS last_purchase
FROM known o
LEFT JOIN known e ON e.customer_unique_id = o.customer_unique_id AND e.order_purchase_timestamp < o.order_purchase_timestamp
WHERE o.order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
GROUP BY o.order_id, o.customer_unique_id, o.order_estimated_delivery_date
