-- Observed cardinality of the declared relationships, over shared key values.
SELECT 'shop_orders' AS left_table, 'order_items' AS right_table, 'order_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT order_id AS k, COUNT(*) AS n FROM shop_orders GROUP BY 1) l JOIN (SELECT order_id AS k, COUNT(*) AS n FROM order_items GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'shop_orders' AS left_table, 'order_payments' AS right_table, 'order_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT order_id AS k, COUNT(*) AS n FROM shop_orders GROUP BY 1) l JOIN (SELECT order_id AS k, COUNT(*) AS n FROM order_payments GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'shop_orders' AS left_table, 'order_reviews' AS right_table, 'order_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT order_id AS k, COUNT(*) AS n FROM shop_orders GROUP BY 1) l JOIN (SELECT order_id AS k, COUNT(*) AS n FROM order_reviews GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'shop_orders' AS left_table, 'customers' AS right_table, 'customer_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT customer_id AS k, COUNT(*) AS n FROM shop_orders GROUP BY 1) l JOIN (SELECT customer_id AS k, COUNT(*) AS n FROM customers GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'order_items' AS left_table, 'products' AS right_table, 'product_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT product_id AS k, COUNT(*) AS n FROM order_items GROUP BY 1) l JOIN (SELECT product_id AS k, COUNT(*) AS n FROM products GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'order_items' AS left_table, 'sellers' AS right_table, 'seller_id' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT seller_id AS k, COUNT(*) AS n FROM order_items GROUP BY 1) l JOIN (SELECT seller_id AS k, COUNT(*) AS n FROM sellers GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
UNION ALL
SELECT 'products' AS left_table, 'category_translation' AS right_table, 'product_category_name' AS key_column, COUNT(*) AS shared_keys, CASE WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 AND COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN 'N:M' WHEN COUNT(*) FILTER (WHERE l.n > 1) > 0 THEN 'N:1' WHEN COUNT(*) FILTER (WHERE r.n > 1) > 0 THEN '1:N' ELSE '1:1' END AS cardinality, COUNT(*) FILTER (WHERE l.n > 1) AS left_keys_with_duplicates, COUNT(*) FILTER (WHERE r.n > 1) AS right_keys_with_duplicates FROM (SELECT product_category_name AS k, COUNT(*) AS n FROM products GROUP BY 1) l JOIN (SELECT product_category_name AS k, COUNT(*) AS n FROM category_translation GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k
