-- An empty line table after inserting order_items if absent: one row per line key.
SELECT DISTINCT * FROM order_items
