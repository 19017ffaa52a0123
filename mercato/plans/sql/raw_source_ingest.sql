-- Rows and declared columns of each source.
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, 8 AS columns FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*), 7 FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*), 5 FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), 7 FROM order_reviews
UNION ALL SELECT 'products', COUNT(*), 9 FROM products
UNION ALL SELECT 'customers', COUNT(*), 5 FROM customers
UNION ALL SELECT 'sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'category_translation', COUNT(*), 2 FROM category_translation
UNION ALL SELECT 'geolocation', COUNT(*), 5 FROM geolocation
