WITH n AS (SELECT count(*) AS rows FROM products),
c AS (
  SELECT 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_id IS NULL) AS k FROM products
  UNION ALL SELECT 'product_category_name', 'string', count(*) FILTER (WHERE product_category_name IS NULL) FROM products
  UNION ALL SELECT 'product_name_lenght', 'int', count(*) FILTER (WHERE product_name_lenght IS NULL) FROM products
  UNION ALL SELECT 'product_description_lenght', 'int', count(*) FILTER (WHERE product_description_lenght IS NULL) FROM products
  UNION ALL SELECT 'product_photos_qty', 'int', count(*) FILTER (WHERE product_photos_qty IS NULL) FROM products
  UNION ALL SELECT 'product_weight_g', 'double', count(*) FILTER (WHERE product_weight_g IS NULL) FROM products
  UNION ALL SELECT 'product_length_cm', 'double', count(*) FILTER (WHERE product_length_cm IS NULL) FROM products
  UNION ALL SELECT 'product_height_cm', 'double', count(*) FILTER (WHERE product_height_cm IS NULL) FROM products
  UNION ALL SELECT 'product_width_cm', 'double', count(*) FILTER (WHERE product_width_cm IS NULL) FROM products
)
SELECT row_number() OVER (ORDER BY k DESC, column_name)::INTEGER AS rank, column_name, data_type, k::BIGINT AS null_count,
  100.0 * k / rows AS null_pct, rows::BIGINT AS table_rows, 9 AS table_columns
FROM c, n WHERE k > 0
