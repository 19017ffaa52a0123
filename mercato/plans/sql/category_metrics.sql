-- Per category: lines, mean line price, total line price.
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
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           CASE WHEN c.customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN c.customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN c.customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN c.customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN c.customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' END AS customer_region,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
           (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
           COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late
    FROM o LEFT JOIN customers c ON o.customer_id = c.customer_id
),
items_analysis AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           oa.customer_id, oa.customer_region, oa.order_purchase_timestamp, s.seller_state,
           CASE WHEN s.seller_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN s.seller_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN s.seller_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN s.seller_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN s.seller_state IN ('PR', 'RS', 'SC') THEN 'Sul' END AS seller_region,
           p.product_category_name, t.product_category_name_english,
           COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM order_items i
    LEFT JOIN oa ON i.order_id = oa.order_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
category_metrics AS (
    SELECT category, COUNT(*) AS sales_volume, AVG(price) AS average_ticket, SUM(price) AS sales_value
    FROM items_analysis GROUP BY category
)
SELECT * FROM category_metrics
