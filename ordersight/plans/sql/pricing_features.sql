-- include: order_fact_ctes
SELECT order_id, total_freight / (total_price + 0.01) AS freight_ratio,
       CASE WHEN total_freight / (total_price + 0.01) > 0.3 THEN 1 ELSE 0 END AS is_high_freight,
       CASE WHEN product_photos_qty >= 3 THEN 1 ELSE 0 END AS has_enough_photos,
       ln(1 + product_description_lenght) AS desc_len_log,
       ln(1 + product_weight_g) AS weight_log
FROM fact
