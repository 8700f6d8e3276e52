-- include: order_fact_ctes
, cent AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
j AS (
  SELECT p.*, c.lat AS clat, c.lng AS clng, s.lat AS slat, s.lng AS slng
  FROM pop p LEFT JOIN cent c ON c.z = p.customer_zip_code_prefix LEFT JOIN cent s ON s.z = p.seller_zip_code_prefix
),
means AS (SELECT avg(clat) AS a, avg(clng) AS b, avg(slat) AS c, avg(slng) AS d FROM j),
f AS (
  SELECT j.*, coalesce(clat, a) AS lat1, coalesce(clng, b) AS lng1, coalesce(slat, c) AS lat2, coalesce(slng, d) AS lng2
  FROM j, means
),
h AS (
  SELECT *, pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2) AS hav
  FROM f
),
g AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(hav, 1.0))) AS distance_km,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS di_delay_days
  FROM h
)
SELECT order_id, di_delay_days,
  (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS di_approval_days,
  (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400000000.0 AS di_carrier_handover_days,
  length(coalesce(review_comment_message, ''))::INTEGER AS di_review_length,
  di_delay_days * total_price AS int_delay_x_price,
  total_freight / (distance_km + 1) AS int_freight_per_km
FROM g
