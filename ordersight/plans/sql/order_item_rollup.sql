-- include: order_fact_ctes
SELECT order_id, num_items, product_id, seller_id, total_price, total_freight FROM item_rollup
