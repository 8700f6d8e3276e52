-- include: order_fact_ctes
SELECT order_id, order_purchase_timestamp, split, cut FROM split
