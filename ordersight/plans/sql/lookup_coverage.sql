-- include: order_fact_ctes
, m AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE h.seller_id IS NULL)::BIGINT AS seller_miss,
         count(*) FILTER (WHERE r.seller_state IS NULL)::BIGINT AS route_miss
  FROM test t
  LEFT JOIN seller_hist h ON h.seller_id = t.seller_id
  LEFT JOIN route_stat r ON r.seller_state = t.seller_state AND r.customer_state = t.customer_state
)
SELECT 'seller' AS lookup, n AS rows, seller_miss AS misses, coalesce(seller_miss / nullif(n, 0), 0.0) AS miss_share FROM m
UNION ALL
SELECT 'route', n, route_miss, coalesce(route_miss / nullif(n, 0), 0.0) FROM m
