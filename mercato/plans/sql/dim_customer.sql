-- Customer dimension: dense key in binary id order (NULL id gets 0) and macro-region.
SELECT CAST(CASE WHEN customer_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY customer_id) END AS INTEGER) AS customer_key,
       customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       COALESCE(CASE WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' END, 'unknown') AS customer_region
FROM customers
