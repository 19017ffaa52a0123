-- Mean of per-order mean review scores by real basket size, sizes with at least 20 orders.
WITH per_order AS (SELECT order_id, COUNT(*) AS real_item_count FROM order_items
                   WHERE order_id IS NOT NULL GROUP BY 1),
     score AS (SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS score FROM order_reviews
               WHERE order_id IS NOT NULL GROUP BY 1)
SELECT real_item_count, COUNT(*) AS orders, AVG(score) AS average_review_score
FROM per_order LEFT JOIN score USING (order_id)
GROUP BY real_item_count
HAVING COUNT(*) >= 20
