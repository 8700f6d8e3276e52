-- include: order_fact_ctes
SELECT review_id, order_id, creation_ts AS review_creation_date, answer_ts AS review_answer_timestamp,
       (length(trim(coalesce(review_creation_date, ''))) > 0 AND creation_ts IS NULL) AS bad_creation_text
FROM reviews_parsed
