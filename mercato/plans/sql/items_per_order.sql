-- Per order: real line count beside the highest line number.
SELECT order_id, COUNT(*) AS real_item_count, MAX(order_item_id) AS max_line_number
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
