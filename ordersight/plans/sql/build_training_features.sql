-- include: order_fact_ctes, training_ctes
SELECT * FROM training_features
