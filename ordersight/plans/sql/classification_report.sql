-- include: order_fact_ctes
, c AS (
  SELECT count(*) FILTER (WHERE risk_score < 0.3 AND target = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE risk_score >= 0.3 AND target = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE risk_score < 0.3 AND target = 1)::BIGINT AS fn,
         count(*) FILTER (WHERE risk_score >= 0.3 AND target = 1)::BIGINT AS tp
  FROM record_scores
),
m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0 FROM c
),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f1_0 FROM m)
SELECT tn, fp, fn, tp, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
       p0 AS precision_0, r0 AS recall_0, f1_0, p1 AS precision_1, r1 AS recall_1, f1_1,
       (f1_0 + f1_1) / 2 AS macro_f1,
       coalesce((f1_0 * (tn + fp) + f1_1 * (tp + fn)) / nullif(tn + fp + fn + tp, 0), 0.0) AS weighted_f1,
       coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0.0) AS f2
FROM f
