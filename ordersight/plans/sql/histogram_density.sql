-- include: order_fact_ctes
, q AS (SELECT quantile_cont(total_price, 0.99) AS p FROM fact),
v AS (SELECT total_price AS x FROM fact, q WHERE total_price < p),
st AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) AS s FROM v),
prm AS (SELECT n, a, b, (b - a) / 30 AS w, s * pow(n, -0.2) AS h FROM st),
bins AS (SELECT i AS bin FROM range(0, 30) t(i)),
cnt AS (
  SELECT CASE WHEN w = 0 THEN 0 ELSE least(floor((x - a) / w)::INTEGER, 29) END AS bin, count(*) AS c FROM v, prm GROUP BY 1
),
dens AS (
  SELECT bins.bin, sum(exp(-pow(((a + (bins.bin + 0.5) * w) - x) / h, 2) / 2)) / (any_value(h) * sqrt(2 * pi())) / any_value(n) AS density
  FROM bins, v, prm GROUP BY bins.bin
)
SELECT bins.bin::INTEGER AS bin, a + bins.bin * w AS lower, a + (bins.bin + 1) * w AS upper, coalesce(cnt.c, 0)::BIGINT AS count, dens.density
FROM bins CROSS JOIN prm LEFT JOIN cnt ON cnt.bin = bins.bin LEFT JOIN dens ON dens.bin = bins.bin
