-- Per person: customer ids held, orders placed, first and last purchase.
WITH people AS (SELECT customer_unique_id, customer_id FROM customers WHERE customer_unique_id IS NOT NULL),
placed AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM shop_orders),
ids AS (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS customer_ids FROM people GROUP BY 1),
bought AS (
    SELECT p.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders, MIN(o.t) AS first_purchase,
           MAX(o.t) AS last_purchase
    FROM people p JOIN placed o ON p.customer_id = o.customer_id GROUP BY 1
)
SELECT ids.customer_unique_id, ids.customer_ids, CAST(COALESCE(bought.orders, 0) AS BIGINT) AS orders,
       bought.first_purchase, bought.last_purchase
FROM ids LEFT JOIN bought USING (customer_unique_id)
