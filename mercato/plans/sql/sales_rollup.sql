-- Sales per year, quarter and month, by category and over all categories.
{star_tables}
, sold AS (
    SELECT f.order_id, c.customer_unique_id AS buyer, p.product_category_name_english AS category, f.sales_value, f.freight_total,
           unnest([{'period': 'year', 'start': date_trunc('year', d.date)}, {'period': 'quarter', 'start': date_trunc('quarter', d.date)},
                   {'period': 'month', 'start': date_trunc('month', d.date)}]) AS span
    FROM fact_sales f JOIN dim_date d ON d.date_key = f.purchase_date_key JOIN dim_product p ON p.product_id = f.product_id
    LEFT JOIN customers c ON c.customer_id = f.customer_id
)
SELECT span.period AS period, CAST(span.start AS DATE) AS period_start, category AS product_category, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT buyer) AS buyers, COUNT(*) AS item_lines, CAST(SUM(sales_value) AS DECIMAL(24, 2)) AS sales_value,
       CAST(SUM(freight_total) AS DECIMAL(24, 2)) AS freight_value
FROM sold GROUP BY GROUPING SETS ((span.period, span.start, category), (span.period, span.start))
