-- Fact rows (one per order line) whose product has no product dimension row.
SELECT i.order_id, CAST(i.order_item_id AS SMALLINT) AS order_item_id, i.product_id
FROM order_items i
WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
