-- Per seller, line-weighted: lines, orders, late share of delivered lines, delivery days, freight.
WITH o AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e
    FROM shop_orders
),
oa AS (
    SELECT order_id, (epoch_us(d) - epoch_us(p)) / 86400000000.0 AS delivery_days,
           (epoch_us(e) - epoch_us(p)) / 86400000000.0 AS estimated_days, COALESCE(d > e, false) AS is_late
    FROM o
),
l AS (
    SELECT i.seller_id, i.order_id, i.freight_value, oa.delivery_days, oa.is_late,
           oa.delivery_days IS NOT NULL AND oa.estimated_days IS NOT NULL AS delivered
    FROM order_items i LEFT JOIN oa ON i.order_id = oa.order_id
    WHERE i.seller_id IS NOT NULL
)
SELECT seller_id, COUNT(*) AS item_lines, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) FILTER (WHERE delivered) AS delivered_lines,
       100.0 * COUNT(*) FILTER (WHERE delivered AND is_late) / NULLIF(COUNT(*) FILTER (WHERE delivered), 0) AS late_pct,
       AVG(CASE WHEN delivered THEN delivery_days END) AS average_delivery_days,
       AVG(freight_value) AS average_freight
FROM l GROUP BY seller_id
