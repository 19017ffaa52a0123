-- Fact references without a dimension row, one row per foreign key.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM shop_orders
),
attrs AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           CAST(year(order_purchase_timestamp) * 10000 + month(order_purchase_timestamp) * 100 + day(order_purchase_timestamp) AS INTEGER) AS purchase_date_key,
           CAST(year(order_estimated_delivery_date) * 10000 + month(order_estimated_delivery_date) * 100 + day(order_estimated_delivery_date) AS INTEGER) AS estimated_delivery_date_key,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
           (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
           COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late,
           epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS delivery_us,
           epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS estimated_us
    FROM o
),
cnt AS (SELECT order_id, COUNT(*) AS item_count FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
pay AS (
    SELECT order_id, COALESCE(SUM(payment_value), 0.0) AS payment_value_total,
           COUNT(payment_sequential) AS payment_count, MAX(payment_installments) AS payment_installments_max,
           string_agg(DISTINCT payment_type, '|' ORDER BY payment_type) AS payment_types
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1
),
rev AS (
    SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS review_score_average,
           COUNT(DISTINCT review_id) AS review_count
    FROM order_reviews WHERE order_id IS NOT NULL GROUP BY 1
),
fact_sales AS (
    SELECT i.order_id, CAST(i.order_item_id AS SMALLINT) AS order_item_id, i.product_id, i.seller_id,
           a.customer_id, a.order_status, CASE WHEN regexp_full_match(i.shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
           a.order_purchase_timestamp, a.order_approved_at, a.order_delivered_carrier_date,
           a.order_delivered_customer_date, a.order_estimated_delivery_date,
           a.purchase_date_key, a.estimated_delivery_date_key,
           CAST(i.price AS DECIMAL(14, 2)) AS price, CAST(i.freight_value AS DECIMAL(14, 2)) AS freight_value,
           CAST(i.price AS DECIMAL(14, 2)) AS sales_value, CAST(i.freight_value AS DECIMAL(14, 2)) AS freight_total,
           CAST(c.item_count AS SMALLINT) AS item_count,
           CAST(sign(a.delivery_us) * ((abs(a.delivery_us) * 10000 + 43200000000) // 86400000000) / 10000.0 AS DECIMAL(12, 4)) AS delivery_days,
           CAST(sign(a.estimated_us) * ((abs(a.estimated_us) * 10000 + 43200000000) // 86400000000) / 10000.0 AS DECIMAL(12, 4)) AS estimated_days, a.is_late,
           CAST(pay.payment_value_total AS DECIMAL(14, 2)) AS payment_value_total,
           CAST(pay.payment_count AS SMALLINT) AS payment_count,
           CAST(pay.payment_installments_max AS SMALLINT) AS payment_installments_max, pay.payment_types,
           CAST(rev.review_score_average AS DECIMAL(4, 2)) AS review_score_average,
           CAST(rev.review_count AS INTEGER) AS review_count
    FROM order_items i
    LEFT JOIN attrs a ON i.order_id = a.order_id
    LEFT JOIN cnt c ON i.order_id = c.order_id
    LEFT JOIN pay ON i.order_id = pay.order_id
    LEFT JOIN rev ON i.order_id = rev.order_id
),
all_dates AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS t FROM o
),
days AS (
    SELECT CAST(g.d AS DATE) AS date
    FROM (SELECT CAST(min(t) AS DATE) AS lo, CAST(max(t) AS DATE) AS hi FROM all_dates) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
    WHERE b.lo IS NOT NULL
),
dim_date AS (
    SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date, CAST(year(date) AS SMALLINT) AS year,
           CAST(quarter(date) AS SMALLINT) AS quarter, CAST(month(date) AS SMALLINT) AS month,
           monthname(date) AS month_name, CAST(weekofyear(date) AS SMALLINT) AS week,
           CAST(day(date) AS SMALLINT) AS day, CAST(isodow(date) - 1 AS SMALLINT) AS day_of_week,
           dayname(date) AS day_name
    FROM days
),
dim_customer AS (
SELECT CAST(CASE WHEN customer_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY customer_id) END AS INTEGER) AS customer_key,
       customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       COALESCE(CASE WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' END, 'unknown') AS customer_region
FROM customers
),
dim_seller AS (
SELECT CAST(CASE WHEN seller_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY seller_id) END AS INTEGER) AS seller_key,
       seller_id, seller_zip_code_prefix, seller_city, seller_state,
       COALESCE(CASE WHEN seller_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN seller_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN seller_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN seller_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN seller_state IN ('PR', 'RS', 'SC') THEN 'Sul' END, 'unknown') AS seller_region
FROM sellers
),
dim_product AS (
SELECT CAST(CASE WHEN p.product_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY p.product_id) END AS INTEGER) AS product_key,
       p.product_id, COALESCE(p.product_category_name, 'unknown') AS product_category_name,
       COALESCE(t.product_category_name_english, 'unknown') AS product_category_name_english,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       CAST(p.product_weight_g AS DECIMAL(12, 2)) AS product_weight_g,
       CAST(p.product_length_cm AS DECIMAL(10, 2)) AS product_length_cm,
       CAST(p.product_height_cm AS DECIMAL(10, 2)) AS product_height_cm,
       CAST(p.product_width_cm AS DECIMAL(10, 2)) AS product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
)
SELECT *, orphan_rows = 0 AS passed FROM (
SELECT 'purchase_date_key' AS fk_column, 'dim_date' AS ref_table, COUNT(*) FILTER (WHERE purchase_date_key IS NOT NULL AND purchase_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS orphan_rows FROM fact_sales
UNION ALL
SELECT 'estimated_delivery_date_key' AS fk_column, 'dim_date' AS ref_table, COUNT(*) FILTER (WHERE estimated_delivery_date_key IS NOT NULL AND estimated_delivery_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS orphan_rows FROM fact_sales
UNION ALL
SELECT 'customer_id' AS fk_column, 'dim_customer' AS ref_table, COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS orphan_rows FROM fact_sales
UNION ALL
SELECT 'product_id' AS fk_column, 'dim_product' AS ref_table, COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS orphan_rows FROM fact_sales
UNION ALL
SELECT 'seller_id' AS fk_column, 'dim_seller' AS ref_table, COUNT(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)) AS orphan_rows FROM fact_sales
)
