-- include: order_fact_ctes
SELECT seller_id, seller_risk_score, seller_orders FROM seller_hist
