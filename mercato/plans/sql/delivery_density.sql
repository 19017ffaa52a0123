-- Sixty-bin densities of actual and estimated delivery days.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM shop_orders
),
oa AS (
    SELECT (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
           (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days
    FROM o
),
v AS (
    SELECT 'delivery_days' AS measure, delivery_days AS x FROM oa WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL
    UNION ALL SELECT 'estimated_days', estimated_days FROM oa WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL
),
s AS (
    SELECT measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, COUNT(*) AS n
    FROM v GROUP BY measure
),
b AS (
    SELECT s.measure, g.b AS bin, s.lo + (g.b - 1) * ((s.hi - s.lo) / 60) AS bin_start,
           CASE WHEN g.b = 60 THEN s.hi ELSE s.lo + g.b * ((s.hi - s.lo) / 60) END AS bin_end, s.n
    FROM s, range(1, 61) g(b)
),
c AS (
    SELECT b.measure, b.bin, b.bin_start, b.bin_end, b.n,
           (SELECT COUNT(*) FROM v WHERE v.measure = b.measure AND v.x >= b.bin_start
                AND (v.x < b.bin_end OR (b.bin = 60 AND v.x <= b.bin_end))) AS rows
    FROM b
)
SELECT measure, CAST(bin AS INTEGER) AS bin, bin_start, bin_end, rows, rows / (n * (bin_end - bin_start)) AS density FROM c
