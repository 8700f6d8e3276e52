-- include: order_fact_ctes
, r AS (SELECT order_purchase_timestamp AS t, row_number() OVER (ORDER BY order_purchase_timestamp, order_id) - 1 AS pos FROM train),
n AS (SELECT count(*) AS n, count(*) // 6 AS t FROM train),
folds AS (SELECT i AS fold, n - (5 - i) * t AS a, n - (5 - i) * t + t - 1 AS b FROM range(0, 5) f(i), n)
SELECT fold::INTEGER AS fold, a::BIGINT AS train_rows, (b - a + 1)::BIGINT AS validation_rows,
  a::BIGINT AS first_validation_position, b::BIGINT AS last_validation_position,
  (SELECT t FROM r WHERE pos = a - 1) AS last_train_time, (SELECT t FROM r WHERE pos = a) AS first_validation_time
FROM folds
