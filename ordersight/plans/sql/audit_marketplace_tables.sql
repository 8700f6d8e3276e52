WITH delivered AS (SELECT * FROM shop_orders WHERE order_status = 'delivered')
SELECT 'line_without_order' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS rows_failed FROM order_items i
UNION ALL SELECT 'line_without_product', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)) FROM order_items i
UNION ALL SELECT 'line_without_seller', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)) FROM order_items i
UNION ALL SELECT 'review_without_order', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)) FROM order_reviews r
UNION ALL SELECT 'repeated_review', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews
UNION ALL SELECT 'payment_without_order', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)) FROM order_payments p
UNION ALL SELECT 'order_without_customer', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) FROM shop_orders o
UNION ALL SELECT 'order_without_lines', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)) FROM shop_orders o
UNION ALL SELECT 'order_without_review', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)) FROM shop_orders o
UNION ALL SELECT 'delivered_without_time', count(*), count(*) FILTER (order_delivered_customer_date IS NULL) FROM delivered
UNION ALL SELECT 'delivered_before_handover', count(*),
       count(*) FILTER (order_delivered_customer_date < order_delivered_carrier_date) FROM delivered
UNION ALL SELECT 'customer_zip_without_point', count(*), count(*) FILTER (NOT EXISTS
       (SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)) FROM shop_customers c
UNION ALL SELECT 'seller_zip_without_point', count(*), count(*) FILTER (NOT EXISTS
       (SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)) FROM shop_sellers s
