-- Per reviewed order: unrounded mean score over its rows and distinct review ids.
SELECT order_id,
       AVG(CAST(review_score AS DOUBLE)) AS review_score_average,
       COUNT(DISTINCT review_id) AS review_count
FROM order_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
