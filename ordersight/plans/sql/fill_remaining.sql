SELECT coalesce(order_id, 'Unknown') AS order_id,
  coalesce(seller_id, 'Unknown') AS seller_id,
  coalesce(num_items, 0) AS num_items,
  coalesce(total_price, 0) AS total_price,
  coalesce(total_freight, 0) AS total_freight,
  coalesce(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
  coalesce(customer_state, 'Unknown') AS customer_state,
  coalesce(seller_zip_code_prefix, 0) AS seller_zip_code_prefix,
  coalesce(seller_state, 'Unknown') AS seller_state,
  coalesce(product_category_name, 'Unknown') AS product_category_name,
  coalesce(product_weight_g, 0) AS product_weight_g,
  coalesce(product_length_cm, 0) AS product_length_cm,
  coalesce(product_height_cm, 0) AS product_height_cm,
  coalesce(product_width_cm, 0) AS product_width_cm,
  coalesce(product_photos_qty, 0) AS product_photos_qty,
  coalesce(product_description_lenght, 0) AS product_description_lenght,
  coalesce(product_category_name_english, 'Unknown') AS product_category_name_english,
  coalesce(purchase_month, 0) AS purchase_month,
  coalesce(purchase_day, 0) AS purchase_day,
  coalesce(purchase_hour, 0) AS purchase_hour,
  coalesce(purchase_dayofweek, 0) AS purchase_dayofweek,
  coalesce(is_weekend, 0) AS is_weekend,
  coalesce(is_month_end, 0) AS is_month_end,
  coalesce(distance_km, 0) AS distance_km,
  coalesce(freight_ratio, 0) AS freight_ratio,
  coalesce(is_high_freight, 0) AS is_high_freight,
  coalesce(desc_len_log, 0) AS desc_len_log,
  coalesce(has_enough_photos, 0) AS has_enough_photos,
  coalesce(seller_recent_defect_rate, 0) AS seller_recent_defect_rate,
  coalesce(seller_risk_score, 0) AS seller_risk_score,
  coalesce(seller_orders, 0) AS seller_orders,
  coalesce(is_new_seller, 0) AS is_new_seller,
  coalesce(route_median_days, 0) AS route_median_days,
  coalesce(route_std_days, 0) AS route_std_days,
  coalesce(route_volume, 0) AS route_volume,
  coalesce(days_estimated, 0) AS days_estimated,
  coalesce(gap_promise_vs_reality, 0) AS gap_promise_vs_reality,
  coalesce(is_optimistic_promise, 0) AS is_optimistic_promise,
  coalesce(weight_log, 0) AS weight_log
FROM score_requests
