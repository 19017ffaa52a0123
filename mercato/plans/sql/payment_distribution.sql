-- Payment rows per non-NULL type, largest first.
SELECT payment_type, COUNT(*) AS payments
FROM order_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY payments DESC, payment_type
