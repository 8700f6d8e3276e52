-- include: order_fact_ctes
, s AS (
  SELECT CASE WHEN review_score <= 2 THEN 'negative' ELSE 'positive' END AS slice, review_comment_message AS m
  FROM fact WHERE review_comment_message IS NOT NULL AND (review_score <= 2 OR review_score = 5)
),
t AS (SELECT slice, unnest(regexp_extract_all(lower(m), '(\p{L}+)')) AS token FROM s),
g AS (SELECT * FROM (VALUES ('produto','product'),('entrega','delivery'),('prazo','deadline'),('chegou','arrived'),('recebi','received'),
  ('ótimo','great'),('bom','good'),('recomendo','recommend'),('loja','store'),('veio','came'),('quebrado','broken'),('errado','wrong'),
  ('atrasou','delayed'),('não','not')) v(token, word)),
w AS (SELECT t.slice, coalesce(g.word, t.token) AS word FROM t LEFT JOIN g ON g.token = t.token),
k AS (
  SELECT slice, word, count(*) AS n FROM w
  WHERE word NOT IN ('a','o','e','de','do','da','que','em','um','uma','para','com','os','as','no','na','mas','por','se','é','the','and','of','to')
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY slice ORDER BY n DESC, word) AS rank FROM k)
SELECT slice, rank::INTEGER AS rank, word, n::BIGINT AS count FROM r WHERE rank <= 100
