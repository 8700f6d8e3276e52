-- include: order_fact_ctes
SELECT CASE WHEN review_score <= 2 THEN 'negative' ELSE 'positive' END AS slice, order_id, review_score, review_comment_message
FROM fact WHERE review_comment_message IS NOT NULL AND (review_score <= 2 OR review_score = 5)
