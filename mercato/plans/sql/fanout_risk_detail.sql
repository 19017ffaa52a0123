-- Per order: rows a direct lines x payments join would make, and the extra ones.
WITH i AS (SELECT order_id, COUNT(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
     p AS (SELECT order_id, COUNT(*) AS n FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1),
     b AS (SELECT COALESCE(i.order_id, p.order_id) AS order_id, COALESCE(i.n, 0) AS item_rows,
                  COALESCE(p.n, 0) AS payment_rows
           FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, CAST(item_rows AS BIGINT) AS item_rows, CAST(payment_rows AS BIGINT) AS payment_rows,
       CAST(item_rows * payment_rows AS BIGINT) AS cartesian_rows,
       CAST(greatest(item_rows * payment_rows - item_rows, 0) AS BIGINT) AS duplication_introduced
FROM b
