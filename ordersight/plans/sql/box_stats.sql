-- include: order_fact_ctes
, q AS (SELECT quantile_cont(total_price, 0.99) AS p FROM fact),
v AS (SELECT total_price AS x FROM fact, q WHERE total_price < p),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT count(*)::BIGINT AS rows, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
  min(x) FILTER (WHERE x >= lo) AS lower_whisker, max(x) FILTER (WHERE x <= hi) AS upper_whisker,
  count(*) FILTER (WHERE x < lo OR x > hi)::BIGINT AS outliers
FROM v, f
