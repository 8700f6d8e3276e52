-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train')
SELECT 'seller_risk_score' AS column_name, coalesce(avg(seller_risk_score), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(seller_risk_score), 0) = 0 THEN 1 ELSE stddev_pop(seller_risk_score) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_median_days' AS column_name, coalesce(avg(route_median_days), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(route_median_days), 0) = 0 THEN 1 ELSE stddev_pop(route_median_days) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_photos_qty' AS column_name, coalesce(avg(product_photos_qty), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_photos_qty), 0) = 0 THEN 1 ELSE stddev_pop(product_photos_qty) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_description_lenght' AS column_name, coalesce(avg(product_description_lenght), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_description_lenght), 0) = 0 THEN 1 ELSE stddev_pop(product_description_lenght) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'freight_ratio' AS column_name, coalesce(avg(freight_ratio), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(freight_ratio), 0) = 0 THEN 1 ELSE stddev_pop(freight_ratio) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'weight_log' AS column_name, coalesce(avg(weight_log), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(weight_log), 0) = 0 THEN 1 ELSE stddev_pop(weight_log) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_std_days' AS column_name, coalesce(avg(route_std_days), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(route_std_days), 0) = 0 THEN 1 ELSE stddev_pop(route_std_days) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_length_cm' AS column_name, coalesce(avg(product_length_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_length_cm), 0) = 0 THEN 1 ELSE stddev_pop(product_length_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_height_cm' AS column_name, coalesce(avg(product_height_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_height_cm), 0) = 0 THEN 1 ELSE stddev_pop(product_height_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_width_cm' AS column_name, coalesce(avg(product_width_cm), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_width_cm), 0) = 0 THEN 1 ELSE stddev_pop(product_width_cm) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_price' AS column_name, coalesce(avg(total_price), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(total_price), 0) = 0 THEN 1 ELSE stddev_pop(total_price) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_freight' AS column_name, coalesce(avg(total_freight), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(total_freight), 0) = 0 THEN 1 ELSE stddev_pop(total_freight) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'distance_km' AS column_name, coalesce(avg(distance_km), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(distance_km), 0) = 0 THEN 1 ELSE stddev_pop(distance_km) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'gap_promise_vs_reality' AS column_name, coalesce(avg(gap_promise_vs_reality), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(gap_promise_vs_reality), 0) = 0 THEN 1 ELSE stddev_pop(gap_promise_vs_reality) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_weight_g' AS column_name, coalesce(avg(product_weight_g), 0)::DOUBLE AS center, CASE WHEN coalesce(stddev_pop(product_weight_g), 0) = 0 THEN 1 ELSE stddev_pop(product_weight_g) END::DOUBLE AS scale FROM tr
