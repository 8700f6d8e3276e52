-- include: order_fact_ctes
, rs AS (
  SELECT p.seller_id, r.creation_ts::DATE AS d, CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END AS is_bad
  FROM reviews_parsed r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) p ON p.order_id = r.order_id
  WHERE r.creation_ts IS NOT NULL
),
c AS (SELECT seller_id, d, sum(is_bad) AS bad, count(*) AS tot FROM rs GROUP BY 1, 2),
span AS (SELECT seller_id, min(d) AS f, max(d) AS l FROM c GROUP BY 1),
grid AS (SELECT seller_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS d FROM span),
daily AS (
  SELECT g.seller_id, g.d, coalesce(c.bad, 0) AS bad, coalesce(c.tot, 0) AS tot
  FROM grid g LEFT JOIN c ON c.seller_id = g.seller_id AND c.d = g.d
),
roll AS (
  SELECT seller_id, d::TIMESTAMP AS day_ts,
    (sum(bad) OVER w + 1) / (sum(tot) OVER w + 5) AS rate
  FROM daily
  WINDOW w AS (PARTITION BY seller_id ORDER BY d RANGE BETWEEN INTERVAL 59 DAY PRECEDING AND CURRENT ROW)
),
mean_rate AS (SELECT avg(rate) AS m FROM roll),
matched AS (
  SELECT p.order_id, p.seller_id, p.order_purchase_timestamp, r.day_ts, r.rate
  FROM pop p ASOF LEFT JOIN roll r ON p.seller_id = r.seller_id AND p.order_purchase_timestamp >= r.day_ts
)
SELECT order_id, seller_id, order_purchase_timestamp,
  CASE WHEN day_ts IS NOT NULL AND order_purchase_timestamp <= day_ts + INTERVAL 60 DAY THEN rate ELSE m END AS seller_recent_defect_rate
FROM matched, mean_rate
