-- Quartiles, 1.5-IQR fences and outliers of line price and freight.
SELECT 'price' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT COUNT(*) FROM order_items WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * (SELECT COUNT(*) FROM order_items WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))
             / NULLIF((SELECT COUNT(price) FROM order_items), 0) AS outlier_pct
FROM (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM order_items)
UNION ALL
SELECT 'freight_value' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT COUNT(*) FROM order_items WHERE freight_value < q1 - 1.5 * (q3 - q1) OR freight_value > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * (SELECT COUNT(*) FROM order_items WHERE freight_value < q1 - 1.5 * (q3 - q1) OR freight_value > q3 + 1.5 * (q3 - q1))
             / NULLIF((SELECT COUNT(freight_value) FROM order_items), 0) AS outlier_pct
FROM (SELECT quantile_cont(freight_value, 0.25) AS q1, quantile_cont(freight_value, 0.75) AS q3 FROM order_items)
