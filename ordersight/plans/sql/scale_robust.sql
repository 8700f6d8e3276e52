-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train')
SELECT 'seller_risk_score' AS column_name, coalesce(quantile_cont(seller_risk_score, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(seller_risk_score, 0.75) - quantile_cont(seller_risk_score, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(seller_risk_score, 0.75) - quantile_cont(seller_risk_score, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_median_days' AS column_name, coalesce(quantile_cont(route_median_days, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(route_median_days, 0.75) - quantile_cont(route_median_days, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(route_median_days, 0.75) - quantile_cont(route_median_days, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_photos_qty' AS column_name, coalesce(quantile_cont(product_photos_qty, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_photos_qty, 0.75) - quantile_cont(product_photos_qty, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_photos_qty, 0.75) - quantile_cont(product_photos_qty, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_description_lenght' AS column_name, coalesce(quantile_cont(product_description_lenght, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_description_lenght, 0.75) - quantile_cont(product_description_lenght, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_description_lenght, 0.75) - quantile_cont(product_description_lenght, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'freight_ratio' AS column_name, coalesce(quantile_cont(freight_ratio, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(freight_ratio, 0.75) - quantile_cont(freight_ratio, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(freight_ratio, 0.75) - quantile_cont(freight_ratio, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'weight_log' AS column_name, coalesce(quantile_cont(weight_log, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(weight_log, 0.75) - quantile_cont(weight_log, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(weight_log, 0.75) - quantile_cont(weight_log, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'route_std_days' AS column_name, coalesce(quantile_cont(route_std_days, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(route_std_days, 0.75) - quantile_cont(route_std_days, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(route_std_days, 0.75) - quantile_cont(route_std_days, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_length_cm' AS column_name, coalesce(quantile_cont(product_length_cm, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_length_cm, 0.75) - quantile_cont(product_length_cm, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_length_cm, 0.75) - quantile_cont(product_length_cm, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_height_cm' AS column_name, coalesce(quantile_cont(product_height_cm, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_height_cm, 0.75) - quantile_cont(product_height_cm, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_height_cm, 0.75) - quantile_cont(product_height_cm, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_width_cm' AS column_name, coalesce(quantile_cont(product_width_cm, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_width_cm, 0.75) - quantile_cont(product_width_cm, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_width_cm, 0.75) - quantile_cont(product_width_cm, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_price' AS column_name, coalesce(quantile_cont(total_price, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(total_price, 0.75) - quantile_cont(total_price, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(total_price, 0.75) - quantile_cont(total_price, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'total_freight' AS column_name, coalesce(quantile_cont(total_freight, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(total_freight, 0.75) - quantile_cont(total_freight, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(total_freight, 0.75) - quantile_cont(total_freight, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'distance_km' AS column_name, coalesce(quantile_cont(distance_km, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(distance_km, 0.75) - quantile_cont(distance_km, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(distance_km, 0.75) - quantile_cont(distance_km, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'gap_promise_vs_reality' AS column_name, coalesce(quantile_cont(gap_promise_vs_reality, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(gap_promise_vs_reality, 0.75) - quantile_cont(gap_promise_vs_reality, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(gap_promise_vs_reality, 0.75) - quantile_cont(gap_promise_vs_reality, 0.25) END::DOUBLE AS scale FROM tr
UNION ALL
SELECT 'product_weight_g' AS column_name, coalesce(quantile_cont(product_weight_g, 0.5), 0)::DOUBLE AS center, CASE WHEN coalesce(quantile_cont(product_weight_g, 0.75) - quantile_cont(product_weight_g, 0.25), 0) = 0 THEN 1 ELSE quantile_cont(product_weight_g, 0.75) - quantile_cont(product_weight_g, 0.25) END::DOUBLE AS scale FROM tr
