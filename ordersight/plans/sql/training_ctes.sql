cent AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
g AS (
  SELECT s.*, c.lat AS clat, c.lng AS clng, d.lat AS slat, d.lng AS slng
  FROM split s LEFT JOIN cent c ON c.z = s.customer_zip_code_prefix LEFT JOIN cent d ON d.z = s.seller_zip_code_prefix
),
means AS (SELECT avg(clat) AS ma, avg(clng) AS mb, avg(slat) AS mc, avg(slng) AS md FROM g),
h AS (
  SELECT g.*, coalesce(clat, ma) AS lat1, coalesce(clng, mb) AS lng1, coalesce(slat, mc) AS lat2, coalesce(slng, md) AS lng2
  FROM g, means
),
dist AS (
  SELECT h.*, 2 * 6371.0 * asin(sqrt(least(
    pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2), 1.0))) AS distance_km
  FROM h
),
rs AS (
  SELECT p.seller_id AS rs_seller, r.creation_ts::DATE AS d, CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END AS is_bad
  FROM reviews_parsed r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) p ON p.order_id = r.order_id
  WHERE r.creation_ts IS NOT NULL
),
rc AS (SELECT rs_seller, d, sum(is_bad) AS bad, count(*) AS tot FROM rs GROUP BY 1, 2),
span AS (SELECT rs_seller, min(d) AS f, max(d) AS l FROM rc GROUP BY 1),
grid AS (SELECT rs_seller, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS d FROM span),
daily AS (
  SELECT gr.rs_seller, gr.d, coalesce(rc.bad, 0) AS bad, coalesce(rc.tot, 0) AS tot
  FROM grid gr LEFT JOIN rc ON rc.rs_seller = gr.rs_seller AND rc.d = gr.d
),
roll AS (
  SELECT rs_seller, d::TIMESTAMP AS day_ts, (sum(bad) OVER w + 1) / (sum(tot) OVER w + 5) AS rate
  FROM daily
  WINDOW w AS (PARTITION BY rs_seller ORDER BY d RANGE BETWEEN INTERVAL 59 DAY PRECEDING AND CURRENT ROW)
),
mean_rate AS (SELECT avg(rate) AS mr FROM roll),
matched AS (
  SELECT dist.*, roll.day_ts, roll.rate
  FROM dist ASOF LEFT JOIN roll ON dist.seller_id = roll.rs_seller AND dist.order_purchase_timestamp >= roll.day_ts
),
feat AS (
  SELECT matched.*,
    CASE WHEN day_ts IS NOT NULL AND order_purchase_timestamp <= day_ts + INTERVAL 60 DAY THEN rate ELSE mr END AS seller_recent_defect_rate,
    coalesce(sh.seller_risk_score, 0.15) AS f_seller_risk_score,
    coalesce(sh.seller_orders, 0)::BIGINT AS f_seller_orders,
    coalesce(rt.route_median_days, 7.0) AS f_route_median_days,
    rt.route_std_days AS f_route_std_days,
    coalesce(rt.route_volume, 0)::BIGINT AS f_route_volume,
    (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS f_days_estimated,
    total_freight / (total_price + 0.01) AS f_freight_ratio
  FROM matched, mean_rate
  LEFT JOIN seller_hist sh ON sh.seller_id = matched.seller_id
  LEFT JOIN route_stat rt ON rt.seller_state = matched.seller_state AND rt.customer_state = matched.customer_state
),
training_features AS (
SELECT order_id, order_purchase_timestamp, seller_id, split, target, num_items, total_price, total_freight,
  customer_zip_code_prefix, customer_state, seller_zip_code_prefix, seller_state, product_category_name,
  product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty, product_description_lenght,
  product_category_name_english,
  month(order_purchase_timestamp) AS purchase_month, day(order_purchase_timestamp) AS purchase_day,
  hour(order_purchase_timestamp) AS purchase_hour, isodow(order_purchase_timestamp) - 1 AS purchase_dayofweek,
  CASE WHEN isodow(order_purchase_timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN order_purchase_timestamp::DATE = last_day(order_purchase_timestamp) THEN 1 ELSE 0 END AS is_month_end,
  distance_km, f_freight_ratio AS freight_ratio,
  CASE WHEN f_freight_ratio > 0.3 THEN 1 ELSE 0 END AS is_high_freight,
  ln(1 + product_description_lenght) AS desc_len_log,
  CASE WHEN product_photos_qty >= 3 THEN 1 ELSE 0 END AS has_enough_photos,
  seller_recent_defect_rate, f_seller_risk_score AS seller_risk_score, f_seller_orders AS seller_orders,
  CASE WHEN f_seller_orders < 5 THEN 1 ELSE 0 END AS is_new_seller,
  f_route_median_days AS route_median_days, f_route_std_days AS route_std_days, f_route_volume AS route_volume,
  f_days_estimated AS days_estimated, f_days_estimated - f_route_median_days AS gap_promise_vs_reality,
  CASE WHEN f_days_estimated - f_route_median_days < -2 THEN 1 ELSE 0 END AS is_optimistic_promise,
  ln(1 + product_weight_g) AS weight_log
FROM feat
)
