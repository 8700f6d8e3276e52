-- include: order_fact_ctes, training_ctes
, n AS (SELECT count(*) AS n FROM training_features WHERE split = 'test')
SELECT seed::INTEGER AS seed, least(100, n)::BIGINT AS rows_written FROM (VALUES (42), (1), (2), (3)) s(seed), n
