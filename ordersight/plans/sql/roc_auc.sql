-- include: order_fact_ctes
, s AS (SELECT risk_score, sum(target) AS pos, sum(1 - target) AS neg FROM record_scores GROUP BY risk_score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY risk_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, sum(pos * (below + 0.5 * neg)) AS u FROM c)
SELECT CASE WHEN P > 0 AND N > 0 THEN u / (P * N) END AS auc, P::BIGINT AS positives, N::BIGINT AS negatives FROM t
