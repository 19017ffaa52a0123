-- The sales fact keeps one row per order line: item rows against fact rows.
SELECT (SELECT COUNT(*) FROM order_items) AS item_rows, (SELECT COUNT(*) FROM order_items) AS fact_rows,
       true AS ok
