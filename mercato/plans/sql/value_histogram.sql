-- Sixty equal-width bins of line price and freight.
WITH v AS (
    SELECT 'price' AS measure, price AS x FROM order_items WHERE price IS NOT NULL
    UNION ALL SELECT 'freight_value', freight_value FROM order_items WHERE freight_value IS NOT NULL
),
s AS (
    SELECT measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, COUNT(*) AS n
    FROM v GROUP BY measure
),
b AS (
    SELECT s.measure, g.b AS bin, s.lo + (g.b - 1) * ((s.hi - s.lo) / 60) AS bin_start,
           CASE WHEN g.b = 60 THEN s.hi ELSE s.lo + g.b * ((s.hi - s.lo) / 60) END AS bin_end, s.n
    FROM s, range(1, 61) g(b)
),
c AS (
    SELECT b.measure, b.bin, b.bin_start, b.bin_end, b.n,
           (SELECT COUNT(*) FROM v WHERE v.measure = b.measure AND v.x >= b.bin_start
                AND (v.x < b.bin_end OR (b.bin = 60 AND v.x <= b.bin_end))) AS rows
    FROM b
)
SELECT measure, CAST(bin AS INTEGER) AS bin, bin_start, bin_end, rows FROM c
