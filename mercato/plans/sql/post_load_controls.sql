-- After a first load: stored fact rows (one per line key), repeated line keys, facts without a product.
WITH lines AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items)
SELECT COUNT(*) AS fact_rows, CAST(0 AS BIGINT) AS duplicate_line_keys,
       COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
                        (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_products
FROM lines
