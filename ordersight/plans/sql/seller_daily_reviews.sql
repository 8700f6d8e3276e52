-- include: order_fact_ctes
, rs AS (
  SELECT p.seller_id, r.creation_ts::DATE AS d, CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END AS is_bad
  FROM reviews_parsed r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) p ON p.order_id = r.order_id
  WHERE r.creation_ts IS NOT NULL
),
c AS (SELECT seller_id, d, sum(is_bad)::BIGINT AS bad, count(*)::BIGINT AS tot FROM rs GROUP BY 1, 2),
span AS (SELECT seller_id, min(d) AS f, max(d) AS l FROM c GROUP BY 1),
grid AS (SELECT seller_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT g.seller_id, g.d AS review_day, coalesce(c.bad, 0)::BIGINT AS bad_reviews, coalesce(c.tot, 0)::BIGINT AS total_reviews
FROM grid g LEFT JOIN c ON c.seller_id = g.seller_id AND c.d = g.d
