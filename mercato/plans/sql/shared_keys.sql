-- Distinct non-NULL order ids present in both orders and order lines.
SELECT DISTINCT o.order_id FROM shop_orders o
WHERE o.order_id IS NOT NULL AND o.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
