-- Gap-free daily calendar over every parsed order lifecycle date.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM shop_orders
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
)
SELECT * FROM dim_date
