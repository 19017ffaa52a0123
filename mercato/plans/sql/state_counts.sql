-- Customer rows per customer state and seller rows per seller state.
SELECT 'customer' AS entity, customer_state AS state, COUNT(*) AS rows
FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_state
UNION ALL
SELECT 'seller' AS entity, seller_state AS state, COUNT(*) AS rows
FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state
ORDER BY entity, rows, state
