-- include: order_fact_ctes
SELECT order_id, seller_id, seller_risk_score_filled AS seller_risk_score, seller_orders_filled AS seller_orders,
       CASE WHEN seller_orders_filled < 5 THEN 1 ELSE 0 END AS is_new_seller
FROM test_scored
