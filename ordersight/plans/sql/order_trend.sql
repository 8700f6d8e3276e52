WITH m AS (SELECT last_day(order_purchase_timestamp) AS month_end, count(*)::BIGINT AS orders FROM shop_orders GROUP BY 1),
span AS (SELECT date_trunc('month', min(month_end)) AS a, date_trunc('month', max(month_end)) AS b FROM m),
months AS (SELECT last_day(unnest(generate_series(a, b, INTERVAL 1 MONTH))) AS month_end FROM span)
SELECT months.month_end, coalesce(m.orders, 0)::BIGINT AS orders FROM months LEFT JOIN m ON m.month_end = months.month_end
