-- Lines, line price and freight per purchase date of their order.
WITH o AS (SELECT order_id, CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS purchase_date FROM shop_orders)
SELECT o.purchase_date, COUNT(*) AS item_lines, SUM(i.price) AS sales_value, SUM(i.freight_value) AS freight_value
FROM order_items i JOIN o ON i.order_id = o.order_id
WHERE o.purchase_date IS NOT NULL
GROUP BY o.purchase_date
