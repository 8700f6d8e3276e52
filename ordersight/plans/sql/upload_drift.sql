-- include: order_fact_ctes, training_ctes
, learned AS (SELECT * EXCLUDE (order_id, seller_id, order_purchase_timestamp, split, target) FROM training_features WHERE split = 'train'),
uploaded AS (SELECT * EXCLUDE (order_id, seller_id) FROM score_requests),
texts AS (SELECT unnest(['customer_state', 'seller_state', 'product_category_name', 'product_category_name_english']) AS feature),
train_values AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM learned) ON COLUMNS(*) INTO NAME feature VALUE v),
upload_values AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM uploaded) ON COLUMNS(*) INTO NAME feature VALUE v),
both_sides AS (
  SELECT feature, v, 1 AS t, 0 AS u FROM train_values UNION ALL SELECT feature, v, 0, 1 FROM upload_values
),
typed AS (
  SELECT feature, CASE WHEN feature IN (FROM texts) THEN v END AS label,
         CASE WHEN feature NOT IN (FROM texts) THEN round(v::DOUBLE, 6) END AS number, t, u
  FROM both_sides
),
counted AS (
  SELECT feature, label, number, sum(t) AS t, sum(u) AS u FROM typed
  WHERE label IS NOT NULL OR NOT isnan(number) GROUP BY ALL
),
placed AS (
  SELECT *, sum(t) OVER f AS nt, sum(u) OVER f AS nu,
         sum(t) OVER o AS ct, sum(u) OVER o AS cu,
         min(number) FILTER (WHERE t > 0) OVER f AS lowest, max(number) FILTER (WHERE t > 0) OVER f AS highest
  FROM counted
  WINDOW f AS (PARTITION BY feature), o AS (PARTITION BY feature ORDER BY number, label)
),
moved AS (
  SELECT feature, any_value(nt) AS nt, any_value(nu) AS nu,
         CASE WHEN any_value(label) IS NOT NULL THEN sum(abs(t / nt - u / nu)) / 2 ELSE max(abs(ct / nt - cu / nu)) END AS distance,
         sum(CASE WHEN CASE WHEN label IS NOT NULL THEN t = 0 ELSE number < lowest OR number > highest END THEN u ELSE 0 END) / any_value(nu) AS unseen
  FROM placed GROUP BY feature
),
listed AS (
  SELECT column_name AS feature FROM (DESCRIBE score_requests) WHERE column_name NOT IN ('order_id', 'seller_id')
)
SELECT feature,
       1 - coalesce(nt, 0) / (SELECT count(*) FROM learned) AS train_null_share,
       1 - coalesce(nu, 0) / (SELECT count(*) FROM uploaded) AS upload_null_share,
       CASE WHEN nt > 0 AND nu > 0 THEN distance END AS distance,
       CASE WHEN nt > 0 AND nu > 0 THEN unseen END AS unseen_share
FROM listed LEFT JOIN moved USING (feature)
