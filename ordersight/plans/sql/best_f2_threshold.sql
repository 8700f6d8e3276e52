-- include: order_fact_ctes
, grid AS (SELECT i, 0.01 + i * 0.01 AS t FROM range(0, 99) g(i)),
P AS (SELECT sum(target) AS p FROM record_scores),
sw AS (
  SELECT g.i, g.t,
         count(*) FILTER (WHERE s.risk_score >= g.t AND s.target = 1) AS tp,
         count(*) FILTER (WHERE s.risk_score >= g.t AND s.target = 0) AS fp
  FROM grid g, record_scores s GROUP BY g.i, g.t
),
m AS (SELECT sw.*, P.p - tp AS fn FROM sw, P)
SELECT t AS threshold, coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0.0) AS f2,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM m ORDER BY f2 DESC, i LIMIT 1
