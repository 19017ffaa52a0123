-- Repeats and NULL parts of each source's declared key.
WITH k AS (
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_key_rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id, order_item_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS BIGINT) AS null_key_rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id, payment_sequential' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) AS BIGINT) AS null_key_rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_key_rows FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM products)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_key_rows FROM products
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_key_rows FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix, geolocation_lat, geolocation_lng' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR geolocation_lat IS NULL OR geolocation_lng IS NULL) AS BIGINT) AS null_key_rows FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS key_columns, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS BIGINT) AS duplicate_key_rows, CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_key_rows FROM category_translation
)
SELECT *, duplicate_key_rows = 0 AND null_key_rows = 0 AS is_unique FROM k
