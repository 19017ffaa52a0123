-- Per month of first purchase: how many people buy in each month since then.
WITH placed AS (
    SELECT customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t
    FROM shop_orders
),
bought AS (
    SELECT c.customer_unique_id AS person, CAST(date_trunc('month', p.t) AS DATE) AS month
    FROM placed p JOIN customers c ON c.customer_id = p.customer_id
    WHERE p.t IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
cohorts AS (SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_after,
       cohort_customers, COUNT(DISTINCT person) AS buyers
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY ALL
