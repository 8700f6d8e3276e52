SELECT num_items, total_price, total_freight, customer_zip_code_prefix, customer_state, seller_zip_code_prefix, seller_state,
  product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty,
  product_description_lenght, product_category_name_english, purchase_month, purchase_day, purchase_hour, purchase_dayofweek,
  is_weekend, is_month_end, distance_km, freight_ratio, is_high_freight, desc_len_log, has_enough_photos,
  seller_recent_defect_rate, seller_risk_score, seller_orders, is_new_seller, route_median_days, route_std_days, route_volume,
  days_estimated, gap_promise_vs_reality, is_optimistic_promise, 0 AS Cluster_0, 0 AS Cluster_1, 0 AS Cluster_2, 0 AS Cluster_3
FROM score_requests
