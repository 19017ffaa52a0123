-- The reviews that a row-by-row insert keeps where neither review nor order repeats.
-- The walk goes along each order's and each review's rows; a row is kept unless an earlier kept row shares a key.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY review_creation_date, review_id, order_id) AS place FROM order_reviews
),
shared AS (  -- rows that share a key with another row; the rest is always kept
    SELECT row_number() OVER (ORDER BY place) AS turn, * FROM (
        SELECT * FROM ranked
        QUALIFY count(*) OVER (PARTITION BY review_id) > 1 OR count(*) OVER (PARTITION BY order_id) > 1)
),
walk AS (
    SELECT 0::BIGINT AS turn, []::VARCHAR[] AS reviews, []::VARCHAR[] AS orders, 0::BIGINT AS place
    UNION ALL
    SELECT s.turn, CASE WHEN free THEN list_append(reviews, s.review_id) ELSE reviews END,
           CASE WHEN free THEN list_append(orders, s.order_id) ELSE orders END, CASE WHEN free THEN s.place END
    FROM (SELECT w.reviews, w.orders, s.*, NOT list_contains(w.reviews, s.review_id) AND NOT list_contains(w.orders, s.order_id) AS free
          FROM walk w JOIN shared s ON s.turn = w.turn + 1) s
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM ranked WHERE place NOT IN (SELECT place FROM shared) OR place IN (SELECT place FROM walk WHERE place IS NOT NULL)
