-- The first five orders by id, with real line counts and highest line numbers.
SELECT order_id, COUNT(*) AS real_item_count, MAX(order_item_id) AS max_line_number
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
ORDER BY order_id
LIMIT 5
