-- Per order: paid versus sold, in exact two-place decimals.
WITH s AS (SELECT order_id, SUM(CAST(price AS DECIMAL(14, 2))) AS sales_value,
                  SUM(CAST(freight_value AS DECIMAL(14, 2))) AS freight_value
           FROM order_items WHERE order_id IS NOT NULL GROUP BY 1),
     p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(14, 2))) AS payment_value_total
           FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1),
     b AS (SELECT COALESCE(s.order_id, p.order_id) AS order_id,
                  CAST(COALESCE(s.sales_value, 0) AS DECIMAL(24, 2)) AS sales_value,
                  CAST(COALESCE(s.freight_value, 0) AS DECIMAL(24, 2)) AS freight_value,
                  CAST(COALESCE(p.payment_value_total, 0) AS DECIMAL(24, 2)) AS payment_value_total
           FROM s FULL OUTER JOIN p ON s.order_id = p.order_id)
SELECT *, CAST(payment_value_total - (sales_value + freight_value) AS DECIMAL(25, 2)) AS difference,
       payment_value_total - (sales_value + freight_value) = 0 AS matches
FROM b
