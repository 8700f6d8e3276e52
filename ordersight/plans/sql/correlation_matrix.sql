-- include: order_fact_ctes
, z AS (
  SELECT coalesce(total_price, 0)::DOUBLE AS total_price, coalesce(total_freight, 0)::DOUBLE AS total_freight,
         coalesce(product_photos_qty, 0)::DOUBLE AS product_photos_qty, coalesce(product_weight_g, 0)::DOUBLE AS product_weight_g,
         coalesce(review_score, 0)::DOUBLE AS review_score
  FROM fact
)
SELECT 'total_price' AS col_a, 'total_price' AS col_b, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(total_price) = 0 THEN NULL ELSE covar_samp(total_price, total_price) / (stddev_samp(total_price) * stddev_samp(total_price)) END AS r FROM z
UNION ALL
SELECT 'total_price' AS col_a, 'total_freight' AS col_b, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(total_price, total_freight) / (stddev_samp(total_price) * stddev_samp(total_freight)) END AS r FROM z
UNION ALL
SELECT 'total_price' AS col_a, 'product_photos_qty' AS col_b, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(total_price, product_photos_qty) / (stddev_samp(total_price) * stddev_samp(product_photos_qty)) END AS r FROM z
UNION ALL
SELECT 'total_price' AS col_a, 'product_weight_g' AS col_b, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(total_price, product_weight_g) / (stddev_samp(total_price) * stddev_samp(product_weight_g)) END AS r FROM z
UNION ALL
SELECT 'total_price' AS col_a, 'review_score' AS col_b, CASE WHEN stddev_samp(total_price) = 0 OR stddev_samp(review_score) = 0 THEN NULL ELSE covar_samp(total_price, review_score) / (stddev_samp(total_price) * stddev_samp(review_score)) END AS r FROM z
UNION ALL
SELECT 'total_freight' AS col_a, 'total_price' AS col_b, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(total_price) = 0 THEN NULL ELSE covar_samp(total_freight, total_price) / (stddev_samp(total_freight) * stddev_samp(total_price)) END AS r FROM z
UNION ALL
SELECT 'total_freight' AS col_a, 'total_freight' AS col_b, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(total_freight, total_freight) / (stddev_samp(total_freight) * stddev_samp(total_freight)) END AS r FROM z
UNION ALL
SELECT 'total_freight' AS col_a, 'product_photos_qty' AS col_b, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(total_freight, product_photos_qty) / (stddev_samp(total_freight) * stddev_samp(product_photos_qty)) END AS r FROM z
UNION ALL
SELECT 'total_freight' AS col_a, 'product_weight_g' AS col_b, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(total_freight, product_weight_g) / (stddev_samp(total_freight) * stddev_samp(product_weight_g)) END AS r FROM z
UNION ALL
SELECT 'total_freight' AS col_a, 'review_score' AS col_b, CASE WHEN stddev_samp(total_freight) = 0 OR stddev_samp(review_score) = 0 THEN NULL ELSE covar_samp(total_freight, review_score) / (stddev_samp(total_freight) * stddev_samp(review_score)) END AS r FROM z
UNION ALL
SELECT 'product_photos_qty' AS col_a, 'total_price' AS col_b, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(total_price) = 0 THEN NULL ELSE covar_samp(product_photos_qty, total_price) / (stddev_samp(product_photos_qty) * stddev_samp(total_price)) END AS r FROM z
UNION ALL
SELECT 'product_photos_qty' AS col_a, 'total_freight' AS col_b, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(product_photos_qty, total_freight) / (stddev_samp(product_photos_qty) * stddev_samp(total_freight)) END AS r FROM z
UNION ALL
SELECT 'product_photos_qty' AS col_a, 'product_photos_qty' AS col_b, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_photos_qty) / (stddev_samp(product_photos_qty) * stddev_samp(product_photos_qty)) END AS r FROM z
UNION ALL
SELECT 'product_photos_qty' AS col_a, 'product_weight_g' AS col_b, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(product_photos_qty, product_weight_g) / (stddev_samp(product_photos_qty) * stddev_samp(product_weight_g)) END AS r FROM z
UNION ALL
SELECT 'product_photos_qty' AS col_a, 'review_score' AS col_b, CASE WHEN stddev_samp(product_photos_qty) = 0 OR stddev_samp(review_score) = 0 THEN NULL ELSE covar_samp(product_photos_qty, review_score) / (stddev_samp(product_photos_qty) * stddev_samp(review_score)) END AS r FROM z
UNION ALL
SELECT 'product_weight_g' AS col_a, 'total_price' AS col_b, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(total_price) = 0 THEN NULL ELSE covar_samp(product_weight_g, total_price) / (stddev_samp(product_weight_g) * stddev_samp(total_price)) END AS r FROM z
UNION ALL
SELECT 'product_weight_g' AS col_a, 'total_freight' AS col_b, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(product_weight_g, total_freight) / (stddev_samp(product_weight_g) * stddev_samp(total_freight)) END AS r FROM z
UNION ALL
SELECT 'product_weight_g' AS col_a, 'product_photos_qty' AS col_b, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_photos_qty) / (stddev_samp(product_weight_g) * stddev_samp(product_photos_qty)) END AS r FROM z
UNION ALL
SELECT 'product_weight_g' AS col_a, 'product_weight_g' AS col_b, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(product_weight_g, product_weight_g) / (stddev_samp(product_weight_g) * stddev_samp(product_weight_g)) END AS r FROM z
UNION ALL
SELECT 'product_weight_g' AS col_a, 'review_score' AS col_b, CASE WHEN stddev_samp(product_weight_g) = 0 OR stddev_samp(review_score) = 0 THEN NULL ELSE covar_samp(product_weight_g, review_score) / (stddev_samp(product_weight_g) * stddev_samp(review_score)) END AS r FROM z
UNION ALL
SELECT 'review_score' AS col_a, 'total_price' AS col_b, CASE WHEN stddev_samp(review_score) = 0 OR stddev_samp(total_price) = 0 THEN NULL ELSE covar_samp(review_score, total_price) / (stddev_samp(review_score) * stddev_samp(total_price)) END AS r FROM z
UNION ALL
SELECT 'review_score' AS col_a, 'total_freight' AS col_b, CASE WHEN stddev_samp(review_score) = 0 OR stddev_samp(total_freight) = 0 THEN NULL ELSE covar_samp(review_score, total_freight) / (stddev_samp(review_score) * stddev_samp(total_freight)) END AS r FROM z
UNION ALL
SELECT 'review_score' AS col_a, 'product_photos_qty' AS col_b, CASE WHEN stddev_samp(review_score) = 0 OR stddev_samp(product_photos_qty) = 0 THEN NULL ELSE covar_samp(review_score, product_photos_qty) / (stddev_samp(review_score) * stddev_samp(product_photos_qty)) END AS r FROM z
UNION ALL
SELECT 'review_score' AS col_a, 'product_weight_g' AS col_b, CASE WHEN stddev_samp(review_score) = 0 OR stddev_samp(product_weight_g) = 0 THEN NULL ELSE covar_samp(review_score, product_weight_g) / (stddev_samp(review_score) * stddev_samp(product_weight_g)) END AS r FROM z
UNION ALL
SELECT 'review_score' AS col_a, 'review_score' AS col_b, CASE WHEN stddev_samp(review_score) = 0 OR stddev_samp(review_score) = 0 THEN NULL ELSE covar_samp(review_score, review_score) / (stddev_samp(review_score) * stddev_samp(review_score)) END AS r FROM z
