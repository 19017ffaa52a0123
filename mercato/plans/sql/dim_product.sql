-- Product dimension: English category, 'unknown' fills, dense key, rounded measures.
SELECT CAST(CASE WHEN p.product_id IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY p.product_id) END AS INTEGER) AS product_key,
       p.product_id, COALESCE(p.product_category_name, 'unknown') AS product_category_name,
       COALESCE(t.product_category_name_english, 'unknown') AS product_category_name_english,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       CAST(p.product_weight_g AS DECIMAL(12, 2)) AS product_weight_g,
       CAST(p.product_length_cm AS DECIMAL(10, 2)) AS product_length_cm,
       CAST(p.product_height_cm AS DECIMAL(10, 2)) AS product_height_cm,
       CAST(p.product_width_cm AS DECIMAL(10, 2)) AS product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
