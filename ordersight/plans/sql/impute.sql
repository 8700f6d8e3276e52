-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train')
SELECT 'total_price' AS column_name, coalesce(quantile_cont(total_price, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'total_freight' AS column_name, coalesce(quantile_cont(total_freight, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'distance_km' AS column_name, coalesce(quantile_cont(distance_km, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'gap_promise_vs_reality' AS column_name, coalesce(quantile_cont(gap_promise_vs_reality, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_weight_g' AS column_name, coalesce(quantile_cont(product_weight_g, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'seller_risk_score' AS column_name, coalesce(quantile_cont(seller_risk_score, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'route_median_days' AS column_name, coalesce(quantile_cont(route_median_days, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_photos_qty' AS column_name, coalesce(quantile_cont(product_photos_qty, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_description_lenght' AS column_name, coalesce(quantile_cont(product_description_lenght, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'freight_ratio' AS column_name, coalesce(quantile_cont(freight_ratio, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'weight_log' AS column_name, coalesce(quantile_cont(weight_log, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'route_std_days' AS column_name, coalesce(quantile_cont(route_std_days, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_length_cm' AS column_name, coalesce(quantile_cont(product_length_cm, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_height_cm' AS column_name, coalesce(quantile_cont(product_height_cm, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'product_width_cm' AS column_name, coalesce(quantile_cont(product_width_cm, 0.5), 0)::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value FROM tr
UNION ALL
SELECT 'customer_state', NULL::DOUBLE, coalesce((SELECT customer_state FROM tr WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1), 'Missing')
UNION ALL
SELECT 'seller_state', NULL::DOUBLE, coalesce((SELECT seller_state FROM tr WHERE seller_state IS NOT NULL GROUP BY seller_state ORDER BY count(*) DESC, seller_state LIMIT 1), 'Missing')
UNION ALL
SELECT 'product_category_name_english', NULL::DOUBLE, coalesce((SELECT product_category_name_english FROM tr WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english ORDER BY count(*) DESC, product_category_name_english LIMIT 1), 'Missing')
UNION ALL
SELECT 'product_category_name', NULL::DOUBLE, coalesce((SELECT product_category_name FROM tr WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1), 'Missing')
