-- include: order_fact_ctes
, q AS (SELECT quantile_cont(total_price, 0.99) AS p FROM fact)
SELECT fact.* FROM fact, q WHERE total_price < p
