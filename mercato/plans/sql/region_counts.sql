-- Customers and sellers per macro-region, in the fixed report order.
WITH region_of(state, region) AS (
    VALUES ('AC', 'Norte'), ('AM', 'Norte'), ('AP', 'Norte'), ('PA', 'Norte'), ('RO', 'Norte'),
           ('RR', 'Norte'), ('TO', 'Norte'),
           ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'),
           ('PB', 'Nordeste'), ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'),
           ('SE', 'Nordeste'),
           ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MS', 'Centro-Oeste'), ('MT', 'Centro-Oeste'),
           ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
           ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul')
),
report(region, position) AS (
    VALUES ('Sudeste', 0), ('Nordeste', 1), ('Sul', 2), ('Centro-Oeste', 3), ('Norte', 4)
),
c AS (SELECT r.region, COUNT(*) AS n FROM customers JOIN region_of r ON customer_state = r.state GROUP BY 1),
s AS (SELECT r.region, COUNT(*) AS n FROM sellers JOIN region_of r ON seller_state = r.state GROUP BY 1),
both_sides AS (
    SELECT COALESCE(c.region, s.region) AS region, COALESCE(c.n, 0) AS customers, COALESCE(s.n, 0) AS sellers
    FROM c FULL OUTER JOIN s ON c.region = s.region
)
SELECT report.region, CAST(customers AS BIGINT) AS customers, CAST(sellers AS BIGINT) AS sellers
FROM report LEFT JOIN both_sides USING (region)
ORDER BY position
