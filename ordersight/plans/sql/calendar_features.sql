SELECT order_id, month(order_purchase_timestamp) AS purchase_month, day(order_purchase_timestamp) AS purchase_day,
       hour(order_purchase_timestamp) AS purchase_hour, isodow(order_purchase_timestamp) - 1 AS purchase_dayofweek,
       CASE WHEN isodow(order_purchase_timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN order_purchase_timestamp::DATE = last_day(order_purchase_timestamp) THEN 1 ELSE 0 END AS is_month_end
FROM shop_orders
