-- include: order_fact_ctes
SELECT seller_state, customer_state, route_median_days, route_std_days, route_volume FROM route_stat
