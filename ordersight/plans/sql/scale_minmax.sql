-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train')
SELECT 'seller_risk_score' AS column_name, coalesce(min(seller_risk_score), 0)::DOUBLE AS center, CASE WHEN coalesce(max(seller_risk_score) - min(seller_risk_score), 0) = 0 THEN 1 ELSE max(seller_risk_score) - min(seller_risk_score) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_median_days' AS column_name, coalesce(min(route_median_days), 0)::DOUBLE AS center, CASE WHEN coalesce(max(route_median_days) - min(route_median_days), 0) = 0 THEN 1 ELSE max(route_median_days) - min(route_median_days) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_photos_qty' AS column_name, coalesce(min(product_photos_qty), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_photos_qty) - min(product_photos_qty), 0) = 0 THEN 1 ELSE max(product_photos_qty) - min(product_photos_qty) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_description_lenght' AS column_name, coalesce(min(product_description_lenght), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_description_lenght) - min(product_description_lenght), 0) = 0 THEN 1 ELSE max(product_description_lenght) - min(product_description_lenght) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'freight_ratio' AS column_name, coalesce(min(freight_ratio), 0)::DOUBLE AS center, CASE WHEN coalesce(max(freight_ratio) - min(freight_ratio), 0) = 0 THEN 1 ELSE max(freight_ratio) - min(freight_ratio) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'weight_log' AS column_name, coalesce(min(weight_log), 0)::DOUBLE AS center, CASE WHEN coalesce(max(weight_log) - min(weight_log), 0) = 0 THEN 1 ELSE max(weight_log) - min(weight_log) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_std_days' AS column_name, coalesce(min(route_std_days), 0)::DOUBLE AS center, CASE WHEN coalesce(max(route_std_days) - min(route_std_days), 0) = 0 THEN 1 ELSE max(route_std_days) - min(route_std_days) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_length_cm' AS column_name, coalesce(min(product_length_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_length_cm) - min(product_length_cm), 0) = 0 THEN 1 ELSE max(product_length_cm) - min(product_length_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_height_cm' AS column_name, coalesce(min(product_height_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_height_cm) - min(product_height_cm), 0) = 0 THEN 1 ELSE max(product_height_cm) - min(product_height_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_width_cm' AS column_name, coalesce(min(product_width_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_width_cm) - min(product_width_cm), 0) = 0 THEN 1 ELSE max(product_width_cm) - min(product_width_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_price' AS column_name, coalesce(min(total_price), 0)::DOUBLE AS center, CASE WHEN coalesce(max(total_price) - min(total_price), 0) = 0 THEN 1 ELSE max(total_price) - min(total_price) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_freight' AS column_name, coalesce(min(total_freight), 0)::DOUBLE AS center, CASE WHEN coalesce(max(total_freight) - min(total_freight), 0) = 0 THEN 1 ELSE max(total_freight) - min(total_freight) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'distance_km' AS column_name, coalesce(min(distance_km), 0)::DOUBLE AS center, CASE WHEN coalesce(max(distance_km) - min(distance_km), 0) = 0 THEN 1 ELSE max(distance_km) - min(distance_km) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'gap_promise_vs_reality' AS column_name, coalesce(min(gap_promise_vs_reality), 0)::DOUBLE AS center, CASE WHEN coalesce(max(gap_promise_vs_reality) - min(gap_promise_vs_reality), 0) = 0 THEN 1 ELSE max(gap_promise_vs_reality) - min(gap_promise_vs_reality) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_weight_g' AS column_name, coalesce(min(product_weight_g), 0)::DOUBLE AS center, CASE WHEN coalesce(max(product_weight_g) - min(product_weight_g), 0) = 0 THEN 1 ELSE max(product_weight_g) - min(product_weight_g) END::DOUBLE AS scale FROM tr
