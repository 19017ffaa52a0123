-- One row per order line key with both parts present (rows with equal keys are equal).
SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
