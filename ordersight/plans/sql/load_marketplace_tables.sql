-- include: order_fact_ctes
SELECT 'shop_orders' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE NOT (bad_c OR bad_a))::BIGINT AS rows_kept,
  count(*) FILTER (WHERE bad_c OR bad_a)::BIGINT AS rows_quarantined
FROM (SELECT (length(trim(coalesce(review_creation_date, ''))) > 0 AND creation_ts IS NULL) AS bad_c,
             (length(trim(coalesce(review_answer_timestamp, ''))) > 0 AND answer_ts IS NULL) AS bad_a FROM reviews_parsed)
UNION ALL
SELECT 'order_payments' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM order_payments
UNION ALL
SELECT 'shop_customers' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM shop_customers
UNION ALL
SELECT 'shop_sellers' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM shop_sellers
UNION ALL
SELECT 'products' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM products
UNION ALL
SELECT 'geolocation' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_kept, 0::BIGINT AS rows_quarantined FROM category_names
