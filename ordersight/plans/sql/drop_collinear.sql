-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train'),
imp AS (SELECT coalesce(total_price, (SELECT coalesce(quantile_cont(total_price, 0.5), 0) FROM tr)) AS total_price, coalesce(total_freight, (SELECT coalesce(quantile_cont(total_freight, 0.5), 0) FROM tr)) AS total_freight, coalesce(distance_km, (SELECT coalesce(quantile_cont(distance_km, 0.5), 0) FROM tr)) AS distance_km, coalesce(gap_promise_vs_reality, (SELECT coalesce(quantile_cont(gap_promise_vs_reality, 0.5), 0) FROM tr)) AS gap_promise_vs_reality, coalesce(product_weight_g, (SELECT coalesce(quantile_cont(product_weight_g, 0.5), 0) FROM tr)) AS product_weight_g, coalesce(seller_risk_score, (SELECT coalesce(quantile_cont(seller_risk_score, 0.5), 0) FROM tr)) AS seller_risk_score, coalesce(route_median_days, (SELECT coalesce(quantile_cont(route_median_days, 0.5), 0) FROM tr)) AS route_median_days, coalesce(product_photos_qty, (SELECT coalesce(quantile_cont(product_photos_qty, 0.5), 0) FROM tr)) AS product_photos_qty, coalesce(product_description_lenght, (SELECT coalesce(quantile_cont(product_description_lenght, 0.5), 0) FROM tr)) AS product_description_lenght, coalesce(freight_ratio, (SELECT coalesce(quantile_cont(freight_ratio, 0.5), 0) FROM tr)) AS freight_ratio, coalesce(weight_log, (SELECT coalesce(quantile_cont(weight_log, 0.5), 0) FROM tr)) AS weight_log, coalesce(route_std_days, (SELECT coalesce(quantile_cont(route_std_days, 0.5), 0) FROM tr)) AS route_std_days, coalesce(product_length_cm, (SELECT coalesce(quantile_cont(product_length_cm, 0.5), 0) FROM tr)) AS product_length_cm, coalesce(product_height_cm, (SELECT coalesce(quantile_cont(product_height_cm, 0.5), 0) FROM tr)) AS product_height_cm, coalesce(product_width_cm, (SELECT coalesce(quantile_cont(product_width_cm, 0.5), 0) FROM tr)) AS product_width_cm FROM tr),
lim AS (SELECT (SELECT quantile_cont(total_price, 0.75) + 3 * (quantile_cont(total_price, 0.75) - quantile_cont(total_price, 0.25)) FROM imp) AS u_total_price, (SELECT quantile_cont(total_freight, 0.75) + 3 * (quantile_cont(total_freight, 0.75) - quantile_cont(total_freight, 0.25)) FROM imp) AS u_total_freight, (SELECT quantile_cont(distance_km, 0.75) + 3 * (quantile_cont(distance_km, 0.75) - quantile_cont(distance_km, 0.25)) FROM imp) AS u_distance_km, (SELECT quantile_cont(gap_promise_vs_reality, 0.75) + 3 * (quantile_cont(gap_promise_vs_reality, 0.75) - quantile_cont(gap_promise_vs_reality, 0.25)) FROM imp) AS u_gap_promise_vs_reality, (SELECT quantile_cont(product_weight_g, 0.75) + 3 * (quantile_cont(product_weight_g, 0.75) - quantile_cont(product_weight_g, 0.25)) FROM imp) AS u_product_weight_g, (SELECT quantile_cont(seller_risk_score, 0.75) + 3 * (quantile_cont(seller_risk_score, 0.75) - quantile_cont(seller_risk_score, 0.25)) FROM imp) AS u_seller_risk_score, (SELECT quantile_cont(route_median_days, 0.75) + 3 * (quantile_cont(route_median_days, 0.75) - quantile_cont(route_median_days, 0.25)) FROM imp) AS u_route_median_days, (SELECT quantile_cont(product_photos_qty, 0.75) + 3 * (quantile_cont(product_photos_qty, 0.75) - quantile_cont(product_photos_qty, 0.25)) FROM imp) AS u_product_photos_qty, (SELECT quantile_cont(product_description_lenght, 0.75) + 3 * (quantile_cont(product_description_lenght, 0.75) - quantile_cont(product_description_lenght, 0.25)) FROM imp) AS u_product_description_lenght, (SELECT quantile_cont(freight_ratio, 0.75) + 3 * (quantile_cont(freight_ratio, 0.75) - quantile_cont(freight_ratio, 0.25)) FROM imp) AS u_freight_ratio, (SELECT quantile_cont(weight_log, 0.75) + 3 * (quantile_cont(weight_log, 0.75) - quantile_cont(weight_log, 0.25)) FROM imp) AS u_weight_log, (SELECT quantile_cont(route_std_days, 0.75) + 3 * (quantile_cont(route_std_days, 0.75) - quantile_cont(route_std_days, 0.25)) FROM imp) AS u_route_std_days, (SELECT quantile_cont(product_length_cm, 0.75) + 3 * (quantile_cont(product_length_cm, 0.75) - quantile_cont(product_length_cm, 0.25)) FROM imp) AS u_product_length_cm, (SELECT quantile_cont(product_height_cm, 0.75) + 3 * (quantile_cont(product_height_cm, 0.75) - quantile_cont(product_height_cm, 0.25)) FROM imp) AS u_product_height_cm, (SELECT quantile_cont(product_width_cm, 0.75) + 3 * (quantile_cont(product_width_cm, 0.75) - quantile_cont(product_width_cm, 0.25)) FROM imp) AS u_product_width_cm),
lg AS (SELECT ln(1 + CASE WHEN (CASE WHEN total_price > u_total_price THEN u_total_price ELSE total_price END) < 0 THEN 0 ELSE (CASE WHEN total_price > u_total_price THEN u_total_price ELSE total_price END) END) AS total_price, ln(1 + CASE WHEN (CASE WHEN total_freight > u_total_freight THEN u_total_freight ELSE total_freight END) < 0 THEN 0 ELSE (CASE WHEN total_freight > u_total_freight THEN u_total_freight ELSE total_freight END) END) AS total_freight, ln(1 + CASE WHEN (CASE WHEN distance_km > u_distance_km THEN u_distance_km ELSE distance_km END) < 0 THEN 0 ELSE (CASE WHEN distance_km > u_distance_km THEN u_distance_km ELSE distance_km END) END) AS distance_km, ln(1 + CASE WHEN (CASE WHEN gap_promise_vs_reality > u_gap_promise_vs_reality THEN u_gap_promise_vs_reality ELSE gap_promise_vs_reality END) < 0 THEN 0 ELSE (CASE WHEN gap_promise_vs_reality > u_gap_promise_vs_reality THEN u_gap_promise_vs_reality ELSE gap_promise_vs_reality END) END) AS gap_promise_vs_reality, ln(1 + CASE WHEN (CASE WHEN product_weight_g > u_product_weight_g THEN u_product_weight_g ELSE product_weight_g END) < 0 THEN 0 ELSE (CASE WHEN product_weight_g > u_product_weight_g THEN u_product_weight_g ELSE product_weight_g END) END) AS product_weight_g, CASE WHEN seller_risk_score > u_seller_risk_score THEN u_seller_risk_score ELSE seller_risk_score END AS seller_risk_score, CASE WHEN route_median_days > u_route_median_days THEN u_route_median_days ELSE route_median_days END AS route_median_days, CASE WHEN product_photos_qty > u_product_photos_qty THEN u_product_photos_qty ELSE product_photos_qty END AS product_photos_qty, CASE WHEN product_description_lenght > u_product_description_lenght THEN u_product_description_lenght ELSE product_description_lenght END AS product_description_lenght, CASE WHEN freight_ratio > u_freight_ratio THEN u_freight_ratio ELSE freight_ratio END AS freight_ratio, CASE WHEN weight_log > u_weight_log THEN u_weight_log ELSE weight_log END AS weight_log, CASE WHEN route_std_days > u_route_std_days THEN u_route_std_days ELSE route_std_days END AS route_std_days, CASE WHEN product_length_cm > u_product_length_cm THEN u_product_length_cm ELSE product_length_cm END AS product_length_cm, CASE WHEN product_height_cm > u_product_height_cm THEN u_product_height_cm ELSE product_height_cm END AS product_height_cm, CASE WHEN product_width_cm > u_product_width_cm THEN u_product_width_cm ELSE product_width_cm END AS product_width_cm FROM imp, lim),
pr AS (
SELECT 0 AS i, 1 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(total_price, total_freight) / (stddev_samp(total_price) * stddev_samp(total_freight)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 2 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(distance_km) = 0 THEN NULL ELSE covar_samp(total_price, distance_km) / (stddev_samp(total_price) * stddev_samp(distance_km)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 2 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(distance_km) = 0 THEN NULL ELSE covar_samp(total_freight, distance_km) / (stddev_samp(total_freight) * stddev_samp(distance_km)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 3 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(gap_promise_vs_reality) = 0 THEN NULL ELSE covar_samp(total_price, gap_promise_vs_reality) / (stddev_samp(total_price) * stddev_samp(gap_promise_vs_reality)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 3 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(gap_promise_vs_reality) = 0 THEN NULL ELSE covar_samp(total_freight, gap_promise_vs_reality) / (stddev_samp(total_freight) * stddev_samp(gap_promise_vs_reality)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 3 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(gap_promise_vs_reality) = 0 THEN NULL ELSE covar_samp(distance_km, gap_promise_vs_reality) / (stddev_samp(distance_km) * stddev_samp(gap_promise_vs_reality)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 4 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(total_price, product_weight_g) / (stddev_samp(total_price) * stddev_samp(product_weight_g)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 4 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(total_freight, product_weight_g) / (stddev_samp(total_freight) * stddev_samp(product_weight_g)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 4 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(distance_km, product_weight_g) / (stddev_samp(distance_km) * stddev_samp(product_weight_g)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 4 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_weight_g) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_weight_g)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 5 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(seller_risk_score) = 0 THEN NULL ELSE covar_samp(total_price, seller_risk_score) / (stddev_samp(total_price) * stddev_samp(seller_risk_score)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 5 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(seller_risk_score) = 0 THEN NULL ELSE covar_samp(total_freight, seller_risk_score) / (stddev_samp(total_freight) * stddev_samp(seller_risk_score)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 5 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(seller_risk_score) = 0 THEN NULL ELSE covar_samp(distance_km, seller_risk_score) / (stddev_samp(distance_km) * stddev_samp(seller_risk_score)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 5 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(seller_risk_score) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, seller_risk_score) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(seller_risk_score)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 5 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(seller_risk_score) = 0 THEN NULL ELSE covar_samp(product_weight_g, seller_risk_score) / (stddev_samp(product_weight_g) * stddev_samp(seller_risk_score)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 6 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(total_price, route_median_days) / (stddev_samp(total_price) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 6 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(total_freight, route_median_days) / (stddev_samp(total_freight) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 6 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(distance_km, route_median_days) / (stddev_samp(distance_km) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 6 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, route_median_days) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 6 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(product_weight_g, route_median_days) / (stddev_samp(product_weight_g) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 6 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(route_median_days) = 0 THEN NULL ELSE covar_samp(seller_risk_score, route_median_days) / (stddev_samp(seller_risk_score) * stddev_samp(route_median_days)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 7 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(total_price, product_photos_qty) / (stddev_samp(total_price) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 7 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(total_freight, product_photos_qty) / (stddev_samp(total_freight) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 7 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(distance_km, product_photos_qty) / (stddev_samp(distance_km) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 7 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_photos_qty) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 7 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_photos_qty) / (stddev_samp(product_weight_g) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 7 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(seller_risk_score, product_photos_qty) / (stddev_samp(seller_risk_score) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 7 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(route_median_days, product_photos_qty) / (stddev_samp(route_median_days) * stddev_samp(product_photos_qty)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 8 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(total_price, product_description_lenght) / (stddev_samp(total_price) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 8 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(total_freight, product_description_lenght) / (stddev_samp(total_freight) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 8 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(distance_km, product_description_lenght) / (stddev_samp(distance_km) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 8 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_description_lenght) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 8 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_description_lenght) / (stddev_samp(product_weight_g) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 8 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(seller_risk_score, product_description_lenght) / (stddev_samp(seller_risk_score) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 8 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(route_median_days, product_description_lenght) / (stddev_samp(route_median_days) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 8 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_description_lenght) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_description_lenght) / (stddev_samp(product_photos_qty) * stddev_samp(product_description_lenght)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 9 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(total_price, freight_ratio) / (stddev_samp(total_price) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 9 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(total_freight, freight_ratio) / (stddev_samp(total_freight) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 9 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(distance_km, freight_ratio) / (stddev_samp(distance_km) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 9 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, freight_ratio) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 9 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(product_weight_g, freight_ratio) / (stddev_samp(product_weight_g) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 9 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(seller_risk_score, freight_ratio) / (stddev_samp(seller_risk_score) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 9 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(route_median_days, freight_ratio) / (stddev_samp(route_median_days) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 9 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(product_photos_qty, freight_ratio) / (stddev_samp(product_photos_qty) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 9 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(freight_ratio) = 0 THEN NULL ELSE covar_samp(product_description_lenght, freight_ratio) / (stddev_samp(product_description_lenght) * stddev_samp(freight_ratio)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 10 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(total_price, weight_log) / (stddev_samp(total_price) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 10 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(total_freight, weight_log) / (stddev_samp(total_freight) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 10 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(distance_km, weight_log) / (stddev_samp(distance_km) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 10 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, weight_log) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 10 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(product_weight_g, weight_log) / (stddev_samp(product_weight_g) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 10 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(seller_risk_score, weight_log) / (stddev_samp(seller_risk_score) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 10 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(route_median_days, weight_log) / (stddev_samp(route_median_days) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 10 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(product_photos_qty, weight_log) / (stddev_samp(product_photos_qty) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 10 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(product_description_lenght, weight_log) / (stddev_samp(product_description_lenght) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 9 AS i, 10 AS j, CASE WHEN stddev_samp(freight_ratio) = 0 OR stddev_samp(weight_log) = 0 THEN NULL ELSE covar_samp(freight_ratio, weight_log) / (stddev_samp(freight_ratio) * stddev_samp(weight_log)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 11 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(total_price, route_std_days) / (stddev_samp(total_price) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 11 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(total_freight, route_std_days) / (stddev_samp(total_freight) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 11 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(distance_km, route_std_days) / (stddev_samp(distance_km) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 11 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, route_std_days) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 11 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(product_weight_g, route_std_days) / (stddev_samp(product_weight_g) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 11 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(seller_risk_score, route_std_days) / (stddev_samp(seller_risk_score) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 11 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(route_median_days, route_std_days) / (stddev_samp(route_median_days) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 11 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(product_photos_qty, route_std_days) / (stddev_samp(product_photos_qty) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 11 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(product_description_lenght, route_std_days) / (stddev_samp(product_description_lenght) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 9 AS i, 11 AS j, CASE WHEN stddev_samp(freight_ratio) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(freight_ratio, route_std_days) / (stddev_samp(freight_ratio) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 10 AS i, 11 AS j, CASE WHEN stddev_samp(weight_log) = 0 OR stddev_samp(route_std_days) = 0 THEN NULL ELSE covar_samp(weight_log, route_std_days) / (stddev_samp(weight_log) * stddev_samp(route_std_days)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 12 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(total_price, product_length_cm) / (stddev_samp(total_price) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 12 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(total_freight, product_length_cm) / (stddev_samp(total_freight) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 12 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(distance_km, product_length_cm) / (stddev_samp(distance_km) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 12 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_length_cm) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 12 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_length_cm) / (stddev_samp(product_weight_g) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 12 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(seller_risk_score, product_length_cm) / (stddev_samp(seller_risk_score) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 12 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(route_median_days, product_length_cm) / (stddev_samp(route_median_days) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 12 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_length_cm) / (stddev_samp(product_photos_qty) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 12 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(product_description_lenght, product_length_cm) / (stddev_samp(product_description_lenght) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 9 AS i, 12 AS j, CASE WHEN stddev_samp(freight_ratio) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(freight_ratio, product_length_cm) / (stddev_samp(freight_ratio) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 10 AS i, 12 AS j, CASE WHEN stddev_samp(weight_log) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(weight_log, product_length_cm) / (stddev_samp(weight_log) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 11 AS i, 12 AS j, CASE WHEN stddev_samp(route_std_days) = 0 OR stddev_samp(product_length_cm) = 0 THEN NULL ELSE covar_samp(route_std_days, product_length_cm) / (stddev_samp(route_std_days) * stddev_samp(product_length_cm)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 13 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(total_price, product_height_cm) / (stddev_samp(total_price) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 13 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(total_freight, product_height_cm) / (stddev_samp(total_freight) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 13 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(distance_km, product_height_cm) / (stddev_samp(distance_km) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 13 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_height_cm) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 13 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_height_cm) / (stddev_samp(product_weight_g) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 13 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(seller_risk_score, product_height_cm) / (stddev_samp(seller_risk_score) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 13 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(route_median_days, product_height_cm) / (stddev_samp(route_median_days) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 13 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_height_cm) / (stddev_samp(product_photos_qty) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 13 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(product_description_lenght, product_height_cm) / (stddev_samp(product_description_lenght) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 9 AS i, 13 AS j, CASE WHEN stddev_samp(freight_ratio) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(freight_ratio, product_height_cm) / (stddev_samp(freight_ratio) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 10 AS i, 13 AS j, CASE WHEN stddev_samp(weight_log) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(weight_log, product_height_cm) / (stddev_samp(weight_log) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 11 AS i, 13 AS j, CASE WHEN stddev_samp(route_std_days) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(route_std_days, product_height_cm) / (stddev_samp(route_std_days) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 12 AS i, 13 AS j, CASE WHEN stddev_samp(product_length_cm) = 0 OR stddev_samp(product_height_cm) = 0 THEN NULL ELSE covar_samp(product_length_cm, product_height_cm) / (stddev_samp(product_length_cm) * stddev_samp(product_height_cm)) END AS r FROM lg
UNION ALL
SELECT 0 AS i, 14 AS j, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(total_price, product_width_cm) / (stddev_samp(total_price) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 1 AS i, 14 AS j, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(total_freight, product_width_cm) / (stddev_samp(total_freight) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 2 AS i, 14 AS j, CASE WHEN stddev_samp(distance_km) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(distance_km, product_width_cm) / (stddev_samp(distance_km) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 3 AS i, 14 AS j, CASE WHEN stddev_samp(gap_promise_vs_reality) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(gap_promise_vs_reality, product_width_cm) / (stddev_samp(gap_promise_vs_reality) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 4 AS i, 14 AS j, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_width_cm) / (stddev_samp(product_weight_g) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 5 AS i, 14 AS j, CASE WHEN stddev_samp(seller_risk_score) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(seller_risk_score, product_width_cm) / (stddev_samp(seller_risk_score) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 6 AS i, 14 AS j, CASE WHEN stddev_samp(route_median_days) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(route_median_days, product_width_cm) / (stddev_samp(route_median_days) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 7 AS i, 14 AS j, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_width_cm) / (stddev_samp(product_photos_qty) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 8 AS i, 14 AS j, CASE WHEN stddev_samp(product_description_lenght) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(product_description_lenght, product_width_cm) / (stddev_samp(product_description_lenght) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 9 AS i, 14 AS j, CASE WHEN stddev_samp(freight_ratio) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(freight_ratio, product_width_cm) / (stddev_samp(freight_ratio) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 10 AS i, 14 AS j, CASE WHEN stddev_samp(weight_log) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(weight_log, product_width_cm) / (stddev_samp(weight_log) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 11 AS i, 14 AS j, CASE WHEN stddev_samp(route_std_days) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(route_std_days, product_width_cm) / (stddev_samp(route_std_days) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 12 AS i, 14 AS j, CASE WHEN stddev_samp(product_length_cm) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(product_length_cm, product_width_cm) / (stddev_samp(product_length_cm) * stddev_samp(product_width_cm)) END AS r FROM lg
UNION ALL
SELECT 13 AS i, 14 AS j, CASE WHEN stddev_samp(product_height_cm) = 0 OR stddev_samp(product_width_cm) = 0 THEN NULL ELSE covar_samp(product_height_cm, product_width_cm) / (stddev_samp(product_height_cm) * stddev_samp(product_width_cm)) END AS r FROM lg
),
nm AS (SELECT 0 AS pos, 'total_price' AS name UNION ALL SELECT 1 AS pos, 'total_freight' AS name UNION ALL SELECT 2 AS pos, 'distance_km' AS name UNION ALL SELECT 3 AS pos, 'gap_promise_vs_reality' AS name UNION ALL SELECT 4 AS pos, 'product_weight_g' AS name UNION ALL SELECT 5 AS pos, 'seller_risk_score' AS name UNION ALL SELECT 6 AS pos, 'route_median_days' AS name UNION ALL SELECT 7 AS pos, 'product_photos_qty' AS name UNION ALL SELECT 8 AS pos, 'product_description_lenght' AS name UNION ALL SELECT 9 AS pos, 'freight_ratio' AS name UNION ALL SELECT 10 AS pos, 'weight_log' AS name UNION ALL SELECT 11 AS pos, 'route_std_days' AS name UNION ALL SELECT 12 AS pos, 'product_length_cm' AS name UNION ALL SELECT 13 AS pos, 'product_height_cm' AS name UNION ALL SELECT 14 AS pos, 'product_width_cm' AS name),
first_hit AS (SELECT j, min(i) AS i FROM pr WHERE abs(r) > 0.95 GROUP BY j)
SELECT nm.name AS column_name, nm.pos::INTEGER AS position, first_hit.i IS NOT NULL AS dropped, b.name AS because_of
FROM nm LEFT JOIN first_hit ON first_hit.j = nm.pos LEFT JOIN nm b ON b.pos = first_hit.i
