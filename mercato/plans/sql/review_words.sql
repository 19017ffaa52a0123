-- Words of review messages with the scores of the reviews that hold them.
WITH written AS (SELECT DISTINCT review_id, order_id, review_comment_message AS m, review_score FROM order_reviews WHERE review_comment_message IS NOT NULL),
words AS (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(m)), '\p{L}+'))) AS word FROM written
)
SELECT word, COUNT(*) AS reviews, AVG(review_score) AS average_review_score,
       AVG(review_score) - (SELECT AVG(review_score) FROM written) AS score_difference
FROM words GROUP BY word
