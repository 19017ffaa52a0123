-- Periods in which a person's successive orders have the same zip prefix.
{star_tables}
, placed AS (
    SELECT c.*, o.order_id, o.order_purchase_timestamp AS t,
           row_number() OVER w AS place, lag(c.customer_zip_code_prefix) OVER w AS before
    FROM o JOIN customers c ON c.customer_id = o.customer_id WHERE o.order_purchase_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)
),
versions AS (
    SELECT *, CAST(SUM(CASE WHEN place = 1 OR before IS DISTINCT FROM customer_zip_code_prefix THEN 1 ELSE 0 END)
                   OVER (PARTITION BY customer_unique_id ORDER BY place) AS INTEGER) AS version FROM placed
)
SELECT customer_unique_id, version, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix,
       arg_min(customer_city, place) AS customer_city, arg_min(customer_state, place) AS customer_state, MIN(t) AS valid_from,
       lead(MIN(t)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, COUNT(*) AS orders
FROM versions GROUP BY customer_unique_id, version
