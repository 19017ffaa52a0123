-- Per order: payment total, count of sequentials, largest instalment count, sorted distinct types.
SELECT order_id,
       COALESCE(SUM(payment_value), 0.0) AS payment_value_total,
       COUNT(payment_sequential) AS payment_count,
       MAX(payment_installments) AS payment_installments_max,
       string_agg(DISTINCT payment_type, '|' ORDER BY payment_type) AS payment_types
FROM order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
