-- include: order_fact_ctes
SELECT r.order_id, p.seller_id, r.review_score, r.creation_ts AS review_creation_date,
       CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END AS is_bad
FROM reviews_parsed r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) p ON p.order_id = r.order_id
