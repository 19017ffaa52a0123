-- Every spelling of a city with its most common one.
WITH spelt AS (
    SELECT customer_state AS state, customer_city AS city FROM customers UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
),
counted AS (
    SELECT state, city, COUNT(*) AS rows, lower(state) AS s, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS c
    FROM spelt GROUP BY 1, 2
),
ranked AS (
    SELECT s, c, city, row_number() OVER (PARTITION BY s, c ORDER BY SUM(rows) DESC, city) AS place FROM counted GROUP BY 1, 2, 3
)
SELECT state, counted.city, CAST(rows AS BIGINT) AS rows, ranked.city AS clean_city
FROM counted JOIN ranked ON ranked.s = counted.s AND ranked.c = counted.c AND place = 1
