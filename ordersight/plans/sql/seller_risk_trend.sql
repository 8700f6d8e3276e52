-- include: order_fact_ctes, training_ctes
SELECT order_id, seller_recent_defect_rate, seller_risk_score,
  seller_recent_defect_rate - seller_risk_score AS seller_risk_trend
FROM training_features WHERE split = 'test'
