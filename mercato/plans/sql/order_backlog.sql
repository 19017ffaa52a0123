-- Open and overdue orders at the end of every calendar day.
{star_tables}
, counted AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS came,
           CAST(order_estimated_delivery_date AS DATE) AS due
    FROM o
    WHERE order_purchase_timestamp IS NOT NULL AND order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'
      AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
)
SELECT d.date, COUNT(*) FILTER (bought = d.date) AS purchased, COUNT(*) FILTER (came = d.date) AS delivered,
       COUNT(*) FILTER (bought <= d.date AND (came IS NULL OR came > d.date)) AS open_orders,
       COUNT(*) FILTER (bought <= d.date AND (came IS NULL OR came > d.date) AND due <= d.date) AS overdue_orders
FROM dim_date d LEFT JOIN counted ON true GROUP BY 1
