-- Pairs of categories bought by the same people, with their lift.
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person,
           COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM order_items i JOIN shop_orders s ON s.order_id = i.order_id JOIN customers c ON c.customer_id = s.customer_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
buyers AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.category AS a, b.category AS b, COUNT(*) AS n FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category GROUP BY 1, 2)
SELECT pairs.a AS category_a, pairs.b AS category_b, pairs.n AS buyers_both, x.n AS buyers_a, y.n AS buyers_b,
       pairs.n * (SELECT COUNT(DISTINCT person) FROM bought) / CAST(x.n * y.n AS DOUBLE) AS lift
FROM pairs JOIN buyers x ON x.category = pairs.a JOIN buyers y ON y.category = pairs.b
