-- Rows repeating an earlier row exactly, per source.
SELECT 'shop_orders' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM products
UNION ALL
SELECT 'customers' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM customers
UNION ALL
SELECT 'sellers' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM sellers
UNION ALL
SELECT 'category_translation' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_translation))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS exact_duplicate_rows, 100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation))) / NULLIF(COUNT(*), 0) AS exact_duplicate_pct FROM geolocation
