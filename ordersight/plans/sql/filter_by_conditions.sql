-- include: order_fact_ctes
SELECT * FROM fact WHERE order_status = 'delivered'
