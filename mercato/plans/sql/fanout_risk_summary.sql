-- Orders with several lines and several payments, and the rows a direct join would add.
WITH i AS (SELECT order_id, COUNT(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
     p AS (SELECT order_id, COUNT(*) AS n FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1),
     b AS (SELECT i.n AS item_rows, p.n AS payment_rows FROM i JOIN p ON i.order_id = p.order_id
           WHERE i.n > 1 AND p.n > 1)
SELECT COUNT(*) AS orders,
       CAST(COALESCE(SUM(item_rows * payment_rows - item_rows), 0) AS BIGINT) AS extra_rows,
       CAST(COALESCE(SUM(item_rows * payment_rows), 0) AS BIGINT) AS resulting_rows
FROM b
