WITH c AS (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) FILTER (WHERE order_approved_at IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE order_delivered_customer_date IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) FILTER (WHERE shipping_limit_date IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) FILTER (WHERE review_comment_title IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) FILTER (WHERE review_comment_message IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_reviews
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM order_payments
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_customers
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_sellers
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_sellers
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_city' AS column_name, count(*) FILTER (WHERE seller_city IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_sellers
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM shop_sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) FILTER (WHERE product_name_lenght IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) FILTER (WHERE product_description_lenght IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE product_photos_qty IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (WHERE product_length_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (WHERE product_height_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (WHERE product_width_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) FILTER (WHERE geolocation_lat IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) FILTER (WHERE geolocation_lng IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) FILTER (WHERE geolocation_city IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) FILTER (WHERE geolocation_state IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE product_category_name_english IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM category_names
UNION ALL
SELECT 'score_requests' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'num_items' AS column_name, count(*) FILTER (WHERE num_items IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'total_price' AS column_name, count(*) FILTER (WHERE total_price IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'total_freight' AS column_name, count(*) FILTER (WHERE total_freight IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE product_weight_g IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (WHERE product_length_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (WHERE product_height_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (WHERE product_width_cm IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE product_photos_qty IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_description_lenght' AS column_name, count(*) FILTER (WHERE product_description_lenght IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE product_category_name_english IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'purchase_month' AS column_name, count(*) FILTER (WHERE purchase_month IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'purchase_day' AS column_name, count(*) FILTER (WHERE purchase_day IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'purchase_hour' AS column_name, count(*) FILTER (WHERE purchase_hour IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'purchase_dayofweek' AS column_name, count(*) FILTER (WHERE purchase_dayofweek IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'is_weekend' AS column_name, count(*) FILTER (WHERE is_weekend IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'is_month_end' AS column_name, count(*) FILTER (WHERE is_month_end IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'distance_km' AS column_name, count(*) FILTER (WHERE distance_km IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'freight_ratio' AS column_name, count(*) FILTER (WHERE freight_ratio IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'is_high_freight' AS column_name, count(*) FILTER (WHERE is_high_freight IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'desc_len_log' AS column_name, count(*) FILTER (WHERE desc_len_log IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'has_enough_photos' AS column_name, count(*) FILTER (WHERE has_enough_photos IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_recent_defect_rate' AS column_name, count(*) FILTER (WHERE seller_recent_defect_rate IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_risk_score' AS column_name, count(*) FILTER (WHERE seller_risk_score IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'seller_orders' AS column_name, count(*) FILTER (WHERE seller_orders IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'is_new_seller' AS column_name, count(*) FILTER (WHERE is_new_seller IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'route_median_days' AS column_name, count(*) FILTER (WHERE route_median_days IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'route_std_days' AS column_name, count(*) FILTER (WHERE route_std_days IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'route_volume' AS column_name, count(*) FILTER (WHERE route_volume IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'days_estimated' AS column_name, count(*) FILTER (WHERE days_estimated IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'gap_promise_vs_reality' AS column_name, count(*) FILTER (WHERE gap_promise_vs_reality IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'is_optimistic_promise' AS column_name, count(*) FILTER (WHERE is_optimistic_promise IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 'weight_log' AS column_name, count(*) FILTER (WHERE weight_log IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS table_rows FROM score_requests
)
SELECT table_name, column_name, null_count, 100.0 * null_count / table_rows AS null_pct, table_rows FROM c WHERE null_count > 0
