-- include: order_fact_ctes
SELECT * FROM fact
