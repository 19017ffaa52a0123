-- Seller dimension: dense key in binary id order (NULL id gets 0) and macro-region.
SELECT CAST(CASE WHEN seller_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY seller_id) END AS INTEGER) AS seller_key,
       seller_id, seller_zip_code_prefix, seller_city, seller_state,
       COALESCE(CASE WHEN seller_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
         WHEN seller_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
         WHEN seller_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
         WHEN seller_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
         WHEN seller_state IN ('PR', 'RS', 'SC') THEN 'Sul' END, 'unknown') AS seller_region
FROM sellers
