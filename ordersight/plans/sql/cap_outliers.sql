-- include: order_fact_ctes, training_ctes
, tr AS (SELECT * FROM training_features WHERE split = 'train'),
imp AS (SELECT coalesce(total_price, (SELECT coalesce(quantile_cont(total_price, 0.5), 0) FROM tr)) AS total_price, coalesce(total_freight, (SELECT coalesce(quantile_cont(total_freight, 0.5), 0) FROM tr)) AS total_freight, coalesce(distance_km, (SELECT coalesce(quantile_cont(distance_km, 0.5), 0) FROM tr)) AS distance_km, coalesce(gap_promise_vs_reality, (SELECT coalesce(quantile_cont(gap_promise_vs_reality, 0.5), 0) FROM tr)) AS gap_promise_vs_reality, coalesce(product_weight_g, (SELECT coalesce(quantile_cont(product_weight_g, 0.5), 0) FROM tr)) AS product_weight_g, coalesce(seller_risk_score, (SELECT coalesce(quantile_cont(seller_risk_score, 0.5), 0) FROM tr)) AS seller_risk_score, coalesce(route_median_days, (SELECT coalesce(quantile_cont(route_median_days, 0.5), 0) FROM tr)) AS route_median_days, coalesce(product_photos_qty, (SELECT coalesce(quantile_cont(product_photos_qty, 0.5), 0) FROM tr)) AS product_photos_qty, coalesce(product_description_lenght, (SELECT coalesce(quantile_cont(product_description_lenght, 0.5), 0) FROM tr)) AS product_description_lenght, coalesce(freight_ratio, (SELECT coalesce(quantile_cont(freight_ratio, 0.5), 0) FROM tr)) AS freight_ratio, coalesce(weight_log, (SELECT coalesce(quantile_cont(weight_log, 0.5), 0) FROM tr)) AS weight_log, coalesce(route_std_days, (SELECT coalesce(quantile_cont(route_std_days, 0.5), 0) FROM tr)) AS route_std_days, coalesce(product_length_cm, (SELECT coalesce(quantile_cont(product_length_cm, 0.5), 0) FROM tr)) AS product_length_cm, coalesce(product_height_cm, (SELECT coalesce(quantile_cont(product_height_cm, 0.5), 0) FROM tr)) AS product_height_cm, coalesce(product_width_cm, (SELECT coalesce(quantile_cont(product_width_cm, 0.5), 0) FROM tr)) AS product_width_cm FROM tr)
SELECT 'total_price' AS column_name, quantile_cont(total_price, 0.25) AS q1, quantile_cont(total_price, 0.75) AS q3,
  quantile_cont(total_price, 0.25) - 3 * (quantile_cont(total_price, 0.75) - quantile_cont(total_price, 0.25)) AS lower,
  quantile_cont(total_price, 0.75) + 3 * (quantile_cont(total_price, 0.75) - quantile_cont(total_price, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'total_freight' AS column_name, quantile_cont(total_freight, 0.25) AS q1, quantile_cont(total_freight, 0.75) AS q3,
  quantile_cont(total_freight, 0.25) - 3 * (quantile_cont(total_freight, 0.75) - quantile_cont(total_freight, 0.25)) AS lower,
  quantile_cont(total_freight, 0.75) + 3 * (quantile_cont(total_freight, 0.75) - quantile_cont(total_freight, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'distance_km' AS column_name, quantile_cont(distance_km, 0.25) AS q1, quantile_cont(distance_km, 0.75) AS q3,
  quantile_cont(distance_km, 0.25) - 3 * (quantile_cont(distance_km, 0.75) - quantile_cont(distance_km, 0.25)) AS lower,
  quantile_cont(distance_km, 0.75) + 3 * (quantile_cont(distance_km, 0.75) - quantile_cont(distance_km, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'gap_promise_vs_reality' AS column_name, quantile_cont(gap_promise_vs_reality, 0.25) AS q1, quantile_cont(gap_promise_vs_reality, 0.75) AS q3,
  quantile_cont(gap_promise_vs_reality, 0.25) - 3 * (quantile_cont(gap_promise_vs_reality, 0.75) - quantile_cont(gap_promise_vs_reality, 0.25)) AS lower,
  quantile_cont(gap_promise_vs_reality, 0.75) + 3 * (quantile_cont(gap_promise_vs_reality, 0.75) - quantile_cont(gap_promise_vs_reality, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_weight_g' AS column_name, quantile_cont(product_weight_g, 0.25) AS q1, quantile_cont(product_weight_g, 0.75) AS q3,
  quantile_cont(product_weight_g, 0.25) - 3 * (quantile_cont(product_weight_g, 0.75) - quantile_cont(product_weight_g, 0.25)) AS lower,
  quantile_cont(product_weight_g, 0.75) + 3 * (quantile_cont(product_weight_g, 0.75) - quantile_cont(product_weight_g, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'seller_risk_score' AS column_name, quantile_cont(seller_risk_score, 0.25) AS q1, quantile_cont(seller_risk_score, 0.75) AS q3,
  quantile_cont(seller_risk_score, 0.25) - 3 * (quantile_cont(seller_risk_score, 0.75) - quantile_cont(seller_risk_score, 0.25)) AS lower,
  quantile_cont(seller_risk_score, 0.75) + 3 * (quantile_cont(seller_risk_score, 0.75) - quantile_cont(seller_risk_score, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'route_median_days' AS column_name, quantile_cont(route_median_days, 0.25) AS q1, quantile_cont(route_median_days, 0.75) AS q3,
  quantile_cont(route_median_days, 0.25) - 3 * (quantile_cont(route_median_days, 0.75) - quantile_cont(route_median_days, 0.25)) AS lower,
  quantile_cont(route_median_days, 0.75) + 3 * (quantile_cont(route_median_days, 0.75) - quantile_cont(route_median_days, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_photos_qty' AS column_name, quantile_cont(product_photos_qty, 0.25) AS q1, quantile_cont(product_photos_qty, 0.75) AS q3,
  quantile_cont(product_photos_qty, 0.25) - 3 * (quantile_cont(product_photos_qty, 0.75) - quantile_cont(product_photos_qty, 0.25)) AS lower,
  quantile_cont(product_photos_qty, 0.75) + 3 * (quantile_cont(product_photos_qty, 0.75) - quantile_cont(product_photos_qty, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_description_lenght' AS column_name, quantile_cont(product_description_lenght, 0.25) AS q1, quantile_cont(product_description_lenght, 0.75) AS q3,
  quantile_cont(product_description_lenght, 0.25) - 3 * (quantile_cont(product_description_lenght, 0.75) - quantile_cont(product_description_lenght, 0.25)) AS lower,
  quantile_cont(product_description_lenght, 0.75) + 3 * (quantile_cont(product_description_lenght, 0.75) - quantile_cont(product_description_lenght, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'freight_ratio' AS column_name, quantile_cont(freight_ratio, 0.25) AS q1, quantile_cont(freight_ratio, 0.75) AS q3,
  quantile_cont(freight_ratio, 0.25) - 3 * (quantile_cont(freight_ratio, 0.75) - quantile_cont(freight_ratio, 0.25)) AS lower,
  quantile_cont(freight_ratio, 0.75) + 3 * (quantile_cont(freight_ratio, 0.75) - quantile_cont(freight_ratio, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'weight_log' AS column_name, quantile_cont(weight_log, 0.25) AS q1, quantile_cont(weight_log, 0.75) AS q3,
  quantile_cont(weight_log, 0.25) - 3 * (quantile_cont(weight_log, 0.75) - quantile_cont(weight_log, 0.25)) AS lower,
  quantile_cont(weight_log, 0.75) + 3 * (quantile_cont(weight_log, 0.75) - quantile_cont(weight_log, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'route_std_days' AS column_name, quantile_cont(route_std_days, 0.25) AS q1, quantile_cont(route_std_days, 0.75) AS q3,
  quantile_cont(route_std_days, 0.25) - 3 * (quantile_cont(route_std_days, 0.75) - quantile_cont(route_std_days, 0.25)) AS lower,
  quantile_cont(route_std_days, 0.75) + 3 * (quantile_cont(route_std_days, 0.75) - quantile_cont(route_std_days, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_length_cm' AS column_name, quantile_cont(product_length_cm, 0.25) AS q1, quantile_cont(product_length_cm, 0.75) AS q3,
  quantile_cont(product_length_cm, 0.25) - 3 * (quantile_cont(product_length_cm, 0.75) - quantile_cont(product_length_cm, 0.25)) AS lower,
  quantile_cont(product_length_cm, 0.75) + 3 * (quantile_cont(product_length_cm, 0.75) - quantile_cont(product_length_cm, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_height_cm' AS column_name, quantile_cont(product_height_cm, 0.25) AS q1, quantile_cont(product_height_cm, 0.75) AS q3,
  quantile_cont(product_height_cm, 0.25) - 3 * (quantile_cont(product_height_cm, 0.75) - quantile_cont(product_height_cm, 0.25)) AS lower,
  quantile_cont(product_height_cm, 0.75) + 3 * (quantile_cont(product_height_cm, 0.75) - quantile_cont(product_height_cm, 0.25)) AS upper FROM imp
UNION ALL
SELECT 'product_width_cm' AS column_name, quantile_cont(product_width_cm, 0.25) AS q1, quantile_cont(product_width_cm, 0.75) AS q3,
  quantile_cont(product_width_cm, 0.25) - 3 * (quantile_cont(product_width_cm, 0.75) - quantile_cont(product_width_cm, 0.25)) AS lower,
  quantile_cont(product_width_cm, 0.75) + 3 * (quantile_cont(product_width_cm, 0.75) - quantile_cont(product_width_cm, 0.25)) AS upper FROM imp
