reviews_parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(r.review_creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(r.review_creation_date), '%Y-%m-%d %H:%M:%S') END AS creation_ts,
    CASE WHEN regexp_full_match(trim(r.review_answer_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(r.review_answer_timestamp), '%Y-%m-%d %H:%M:%S') END AS answer_ts
  FROM order_reviews r
),
item_rollup AS (
  SELECT order_id,
         count(*)::BIGINT AS num_items,
         arg_min(product_id, order_item_id) AS product_id,
         arg_min(seller_id, order_item_id) AS seller_id,
         sum(price::DECIMAL(20,2))::DOUBLE AS total_price,
         sum(freight_value::DECIMAL(20,2))::DOUBLE AS total_freight
  FROM order_items GROUP BY order_id
),
fact AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         r.review_score, r.review_comment_message, r.creation_ts AS review_creation_date,
         i.num_items, i.product_id, i.seller_id, i.total_price, i.total_freight,
         c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         coalesce(p.product_photos_qty, 0) AS product_photos_qty,
         coalesce(p.product_description_lenght, 0) AS product_description_lenght,
         cn.product_category_name_english
  FROM shop_orders o
  LEFT JOIN reviews_parsed r ON r.order_id = o.order_id
  LEFT JOIN item_rollup i ON i.order_id = o.order_id
  LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names cn ON cn.product_category_name = p.product_category_name
),
pop AS (
  SELECT *, CASE WHEN review_score <= 3 THEN 1 ELSE 0 END AS target
  FROM fact WHERE order_status = 'delivered' AND review_score IS NOT NULL
),
split_cut AS (
  SELECT order_purchase_timestamp AS cut FROM pop ORDER BY order_purchase_timestamp
  LIMIT 1 OFFSET (SELECT floor(count(*) * 0.8)::BIGINT FROM pop)
),
split AS (
  SELECT pop.*, CASE WHEN order_purchase_timestamp < cut THEN 'train' ELSE 'test' END AS split, cut
  FROM pop, split_cut
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
train_mean AS (SELECT avg(target) AS m FROM train),
seller_hist AS (
  SELECT seller_id, (sum(target) + 10 * any_value(m)) / (count(*) + 10) AS seller_risk_score,
         count(*)::BIGINT AS seller_orders
  FROM train, train_mean WHERE seller_id IS NOT NULL GROUP BY seller_id
),
test_scored AS (
  SELECT t.*, coalesce(h.seller_risk_score, 0.15) AS seller_risk_score_filled,
         coalesce(h.seller_orders, 0)::BIGINT AS seller_orders_filled
  FROM test t LEFT JOIN seller_hist h ON h.seller_id = t.seller_id
),
record_scores AS (
  SELECT order_id, seller_risk_score_filled AS risk_score, target FROM test_scored
),
route_days AS (
  SELECT seller_state, customer_state,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days
  FROM train
  WHERE order_delivered_customer_date IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
),
route_stat AS (
  SELECT seller_state, customer_state, quantile_cont(days, 0.5) AS route_median_days,
         stddev_samp(days) AS route_std_days, count(*)::BIGINT AS route_volume
  FROM route_days GROUP BY seller_state, customer_state
)
