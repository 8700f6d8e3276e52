SELECT order_id, order_purchase_timestamp,
       (row_number() OVER (ORDER BY order_purchase_timestamp, order_id) - 1)::BIGINT AS position
FROM shop_orders
